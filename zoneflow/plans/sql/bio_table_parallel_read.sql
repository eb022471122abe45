-- Every biography row unchanged.
SELECT * FROM athlete_bio
