"""Slow and plain versions of what the operators compute."""

import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(LOWER))


def shingle_set(text, size):
    own = lower_words(text)
    if not own:
        return set()
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))}


def components(rows, size, percent):
    """Rows (id, text) to (id, set size, smallest id reachable, kept)."""
    sets = [shingle_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    out = []
    for (own, _), s, g in zip(rows, sets, group):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None]
        smallest = min(ids, default=None)
        out.append((own, len(s), smallest, own == smallest))
    return out


def fitting_distance(item, text):
    """The least edit distance between the item and any stretch of the text, both lists of words."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)
