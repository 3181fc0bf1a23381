"""Corpus jobs: each applies one operator to a whole table of a data folder.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet`` (doc_id, quality, toxic), ``pages.parquet`` (page_id,
url) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import credentials, hosts, language, learning, lines, mixing, neighbours, packing, passages, rulefit, simhash, tokens, toxicity
from meteoframe.llm.storage import stored
from meteoframe.llm.words import WORD

#: Ids in a training sequence.
SEQUENCE_LENGTH = 2048

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Bytes from which a passage that occurs again is removed.
PASSAGE_BYTES = 200

#: Documents of each kind that the toxicity model learns from, at most.
TOXICITY_SAMPLE = 3_000

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.5

#: What takes the place of a secret.
SECRET_MARK = "[secret]"

#: Documents of each kind that the quality model learns from, at most.
QUALITY_SAMPLE = 10_000

#: Score from which a document counts as good.
GOOD_FROM = 0.3

#: Hosts with starts of paths, and what becomes of their pages.
URL_RULES = (
    ("org/", hosts.ALLOW),
    ("example.org/es/", hosts.BLOCK),
    ("example.org/en/1", hosts.BLOCK),
    ("com/fr/", hosts.ALLOW),
    ("com/de/", hosts.BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def default_tokenizer() -> str:
    """The tokenizer file used unless another is given: word BPE in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training sequences.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset.  Documents longer than a sequence are cut into full ones first.
    """
    return packed(table(spark, data_dir, "documents", "doc_id", "text"), tokenizer)


def packed(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of documents with their places in sequences, and their token ids if asked for."""
    pieces = tokens.token_pieces(docs.select("doc_id", "text"), tokenizer or default_tokenizer(), SEQUENCE_LENGTH, with_ids=with_ids)
    order = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    return packing.pack(stored(pieces, "pieces"), SEQUENCE_LENGTH, order)


def word_count(text: str = "text") -> Column:
    """Words of a whole text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents to target weights.

    One row per document: doc_id, its size in words, its source's size and
    target, and the words that the mix takes of it, repeats counted.
    """
    docs = table(spark, data_dir, "documents", "doc_id", "source", "text").select("doc_id", "source", word_count().alias("size"))
    mixed = mixing.mix(stored(docs, "sizes"), SOURCE_WEIGHTS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def keeping_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The outcome of ``work`` with the columns of ``docs``, also those named like the columns that it adds."""
    aside = {c: f"_own_{c}" for c in added if c in docs.columns}
    back = {v: k for k, v in aside.items()}
    return work(docs.withColumnsRenamed(aside)).drop(*added).withColumnsRenamed(back).select(*docs.columns)


def mixed(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, with its columns unchanged."""

    def take(docs: DataFrame) -> DataFrame:
        taken = mixing.mix(docs.withColumn("_size", word_count()), SOURCE_WEIGHTS, size="_size").where("copies > 0")
        return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    return keeping_columns(docs, take, "source_size", "target", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by their SimHash fingerprints.

    One row per document: doc_id, fingerprint as 16 hexadecimal digits, and
    component_id, the smallest doc_id of its group.
    """
    docs = simhash.with_fingerprint(table(spark, data_dir, "documents", "doc_id", "text")).drop("text")
    grouped = simhash.near_duplicates(stored(docs, "simhash"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", digits, "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id; rows without an id stay.

    Ids may repeat: rows are numbered, and those with one id are chosen from by fingerprint and a hash of all columns.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    hashed = rows.select("doc_id", "text", "_row", F.xxhash64(*docs.columns).alias("_content"))
    prints = stored(simhash.with_fingerprint(hashed).drop("text"), "simhash")
    grouped = stored(simhash.near_duplicates(prints).where("doc_id is not null"), "groups")
    order = F.struct("doc_id", "fingerprint", "_content", "_row")
    first = grouped.groupBy("component_print").agg(F.min(order).alias("_first")).select(F.col("_first._row").alias("_row"))
    again = grouped.join(first, "_row", "left_anti").select("_row")
    return rows.join(again, "_row", "left_anti").select(*docs.columns)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity model of a bounded sample of labelled documents."""
    return toxicity.fit(learning.labelled_sample(docs.select("doc_id", "text"), labels, "toxic", TOXICITY_SAMPLE))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity.

    One row per document: doc_id, held_out (never learned from), score, and
    predicted (1 from a score of 0.5).
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels", "doc_id", "toxic"))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", learning.held_out().alias("held_out"), "score", predicted)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that do not count as toxic, with their columns unchanged."""
    scored = toxicity.score(docs, fit_toxicity(docs, labels), name="_score")
    return scored.where(F.col("_score") < TOXIC_FROM).select(*docs.columns)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document.

    One row per document: doc_id, how many assigned secrets, access key ids
    and hexadecimal runs it holds, base_sha256 (of the spans of these three)
    and all spans, as kind:start:end joined by commas.
    """
    found = credentials.scan(table(spark, data_dir, "documents", "doc_id", "text")).drop("text")
    strong = F.filter("spans", lambda x: x.kind.isin(*credentials.STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """All documents with each secret in their texts replaced by a mark, and their lengths brought up to date."""

    def mask(docs: DataFrame) -> DataFrame:
        found = credentials.scan(docs, redact=SECRET_MARK)
        return found.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")))

    return keeping_columns(docs, mask, "spans")


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by word and line rules; its source stands for its host.

    One row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept.
    """
    judged = lines.judge(table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return judged.select("doc_id", *lines.COUNTS, "base_failed", "kept")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: page_id, host, path, rule, verdict."""
    judged = hosts.judge_urls(table(spark, data_dir, "pages", "page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality.

    One row per document: doc_id, held_out (never learned from), score, and
    predicted (1 from a score of 0.3).
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    measured = stored(rulefit.statistics(docs).drop("text"), "statistics")
    labels = table(spark, data_dir, "labels", "doc_id", "quality")
    sample = stored(learning.labelled_sample(measured, labels, "quality", QUALITY_SAMPLE), "quality-sample")
    scored = measured.withColumn("score", rulefit.score(*rulefit.fit(sample)))
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", learning.held_out().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of each embedding whose id is divisible by 50: query_id, rank, vec_id, score."""
    return neighbours.nearest(table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language: doc_id, held_out (never learned from), lang_pred, score."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = language.predict(docs.select("doc_id", "text"), language.fit(docs))
    return found.select("doc_id", learning.held_out().alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte that lies in 200 bytes which also start anywhere else, in the same document or another.

    One row per document: doc_id, n_bytes, n_removed, n_spans (runs removed)
    and kept_sha256 (of the bytes left).  A null text counts as an empty one.
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    texts = passages.distinct_texts(docs)
    cut = passages.without_spans(texts, passages.repeated_spans(texts, PASSAGE_BYTES))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    digests = cut.select("digest", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                         F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")
    return docs.select("doc_id", digest).join(stored(digests, "passages", release=True), "digest").drop("digest")
