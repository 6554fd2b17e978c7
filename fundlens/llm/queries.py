"""Jobs over a folder of tables: one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import warc
from fundlens.llm.decontamination import find_benchmark_passages, is_contaminated
from fundlens.llm.fill_in_middle import fill_in_middle, restore
from fundlens.llm.language_id import fit_language_model, predict_languages
from fundlens.llm.lexical_search import rank_documents
from fundlens.llm.near_duplicates import near_duplicate_groups
from fundlens.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_span_model
from fundlens.llm.quality import classify_quality
from fundlens.llm.source_mixing import mix_sources, word_count
from fundlens.llm.storage import store
from fundlens.llm.text_scoring import score_texts
from fundlens.llm.vector_search import nearest_vectors
from fundlens.session import work_dir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it stands in 13-word passages shared with benchmark items, and in which."""
    found = find_benchmark_passages(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    return nearest_vectors(_read(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages say of each page, after they were rewritten record by record."""
    folder = work_dir(spark, "archives")
    records = warc.page_records(_read(spark, tables_dir, "pages"))
    warc.write_page_archives(records, f"{folder}/streams", date="2024-01-01T00:00:00Z")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    return warc.resolve_revisits(store(warc.read_pages(spark, f"{folder}/records"), "archives"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is junk or toxic, and whether it is kept."""
    return classify_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), keep=["doc_id"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1, repeating."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, size=word_count("text"), sources=F.array("source"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under models that have not seen a tenth of them."""
    docs = _read(spark, tables_dir, "documents").withColumn("held_out", _fold(10) == 0)
    return score_texts(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document under links of 80% common two-word shingles."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"), words=2)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what patterns alone find."""
    docs = _read(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_span_model(docs), keep=["doc_id"])
    base = F.filter("spans", lambda span: span.by_pattern)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, PATTERN_KINDS), digest, listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, predicted by a model that has not seen a quarter of them."""
    docs = _read(spark, tables_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return predict_languages(docs, model, keep=["doc_id", "held_out"])


def gap_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle, with digests of the result and of the text read back."""
    docs = fill_in_middle(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
