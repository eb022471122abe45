"""Text-preparation jobs over a data set folder, one function of (session, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import (
    decontamination,
    graded_quality,
    markov_model,
    near_duplicates,
    packing,
    quality_rules,
    source_mix,
    token_files,
    toxicity,
    url_filter,
    web_archive,
    whitening,
)
from zoneflow.llm.url_filter import Rule
from zoneflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_table(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 2048 tokens of the 50k byte-level vocabulary."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"))


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_table(read_table(spark, root, "documents"))


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents in id order, summed up per document from the files read back."""
    docs = read_table(spark, root, "documents")
    files = token_files.write_token_files(docs, token_files.token_folder(docs), _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose two-word shingles are alike by 80 percent."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle=2)


#: Hosts and path prefixes of the page crawl that are shut out or let in.
CRAWL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the crawl's rules."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), CRAWL_RULES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and a verdict on the quality of every document."""
    return quality_rules.quality_rules(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by documents, within a fifth of their words."""
    return decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, learnt from rated ones."""
    return graded_quality.grade_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model of the corpus."""
    return markov_model.score_texts(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and summed up from the captures read back."""
    pages = read_table(spark, root, "pages")
    files = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    captures = web_archive.assemble_captures(web_archive.read_records(files, keep_payload=False))
    kind = pages.schema["page_id"].dataType
    return web_archive.capture_summary(captures).select(
        F.col("page").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    return whitening.whiten_embeddings(read_table(spark, root, "embeddings"))


#: Weights that the sources of the corpus take in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A mix half as large again as the corpus, with at most two copies of any document."""
    mix = source_mix.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, share=1.5, most_copies=2)
    own = F.col("sources")[0]
    return mix.select("doc_id", "size", own["size"].alias("source_size"), own["target"].alias("target"), "taken")
