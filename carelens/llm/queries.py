"""Corpus-preparation jobs over a folder of tables, each taking ``(spark, data_dir)``.

They apply the package's operators to a whole table and reduce their output to
comparable columns: digests of ids and items instead of the ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (
    decontamination, html, licenses, packing, quality, rules, search, simhash, token_store, toxicity, urls, whitening,
)
from carelens.llm.tokens import read_tokenizer
from carelens.llm.training import labelled_sample
from carelens.session import checkpointed, work_dir

# A document is contaminated if at least one word in twenty stands in a benchmark window.
LEAST_HIT_SHARE = 20
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

URL_RULES = [
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id"):
    """One document in five, by its id, takes no part in training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements and passages in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from those not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    scores = toxicity.toxicity(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"), "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from those not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    scores = quality.quality(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def contaminated():
    return (F.col("n_hit") > 0) & (LEAST_HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a store and return what is read back from it."""
    path = work_dir(spark, "token_store")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, read_tokenizer(), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every document by two fixed rules and the votes of all others."""
    judged = rules.quality_votes(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    return _packed(_table(spark, data_dir, "documents"))


def _packed(docs: DataFrame) -> DataFrame:
    parts = packing.pack_sequences(docs, read_tokenizer(), end_id=1, capacity=2048)
    return parts.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_pages(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL and its aliases."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on its sixteen strongest components, one row for each."""
    vectors, scaling = _table(spark, data_dir, "embeddings"), {"scale": 64, "shift": 1_000_000}
    model = whitening.train_whitening(vectors, k=16, **scaling)
    rows = whitening.whiten(vectors, model, **scaling)
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        # With very many vectors the sum no longer fits a long: NULL, not a failed run.
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


# Filters and the last step of the corpus pipeline: (spark, docs, data_dir) -> DataFrame.
# Ids may be missing or repeated, so filters tell rows apart by id and text.


def _row() -> Column:
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))


def _texts(docs: DataFrame, *also: str) -> DataFrame:
    return docs.select(_row().alias("_row"), "text", *(name for name in also if name in docs.columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select("_row").distinct()
    return docs.join(rejected, _row() == rejected["_row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    model = toxicity.train_toxicity(*labelled_sample(docs, labels, "toxic"))
    return _without(docs, toxicity.score_toxicity(_texts(docs), model, "_row").where(F.col("score") >= TOXICITY_THRESHOLD))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    model = quality.train_quality(*labelled_sample(docs, labels, "quality", also="n_chars"))
    return _without(docs, quality.score_quality(_texts(docs, "n_chars"), model, "_row").where(F.col("score") < QUALITY_THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the least id, once if its row is repeated."""
    groups = simhash.near_duplicates(_texts(docs), shingle=3, max_distance=2, key="_row")
    rows = groups.groupBy("_row", "component_id").agg(F.count("*").alias("copies"))
    rows = checkpointed(rows.where("_row != component_id OR copies > 1"), "near_duplicates")
    # Only repeated rows are compared whole; all others stay where they are.
    several = rows.where("_row = component_id").select("_row")
    repeated = docs.join(several, _row() == several["_row"], "left_semi")
    return _without(docs, rows).unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark text."""
    found = decontamination.find_contamination(_texts(docs), _table(spark, data_dir, "benchmark"), key="_row")
    return _without(docs, found.where(contaminated()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the documents."""
    return _packed(docs)
