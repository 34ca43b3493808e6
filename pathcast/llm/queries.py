"""Queries that run each corpus operator with production settings on ``<table>.parquet`` inputs.

Every query takes ``(spark, data_dir)``. Large outputs, such as cleaned texts, are reduced to counts
and SHA-256 digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcast.llm import (
    decontamination,
    line_dedup,
    minhash,
    neighbours,
    phrases,
    pii,
    simhash,
    suffix_dedup,
)
from pathcast.llm.clustering import cluster_vectors
from pathcast.llm.curriculum import build_curriculum
from pathcast.llm.language_id import fit_language_model
from pathcast.llm.texts import encode_utf8, word_count
from pathcast.llm.toxicity import ToxicityModel, fit_toxicity
from pathcast.llm.url_filter import UrlRule, fit_template_tree
from pathcast.operators.ordered import number_rows
from pathcast.session import materialize_parquet

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Keywords typical of spam sites.
SPAM_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra"]
NON_CONTENT_PATTERN = (
    r"(?is)<(script|style|nav|head)\b.*?</\1>|<!--.*?-->|<[^<>]*+>|&#?\w++;"
)
# Weight schedules, assigned to sources round-robin. They average 5, 2 and 1, and converge over time.
SOURCE_SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels, holding out one fifth of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_SCHEDULES`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    numbered_sources, _ = number_rows(sources, ["unnamed", "source"])
    schedules = F.lit([list(weights) for weights in SOURCE_SCHEDULES])
    schedule_index = ((F.col("row_no") - 1) % len(SOURCE_SCHEDULES)).cast("int")
    return numbered_sources.select(
        "source", F.get(schedules, schedule_index).alias("weights")
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``url`` and an ``is_bad`` quality label, which is null if ``html`` is null.

    A page is bad if its visible text is too short, is highly repetitive, has too many non-word
    tokens, or contains spam keywords.
    """
    visible_text = F.lower(F.regexp_replace("html", NON_CONTENT_PATTERN, " "))
    pages = pages.select("url", visible_text.alias("visible")).select(
        "url",
        F.regexp_extract_all("visible", F.lit(r"\p{L}++"), 0).alias("words"),
        F.regexp_count("visible", F.lit(r"\S++")).alias("n_tokens"),
    )
    n_words = F.array_size("words")
    is_bad = (
        (n_words < 25)
        | (F.array_size(F.array_distinct("words")) < 2 * F.sqrt(n_words))
        | (n_words < 0.7 * F.col("n_tokens"))
        | F.arrays_overlap("words", F.lit(SPAM_WORDS))
    )
    return pages.select("url", is_bad.alias("is_bad"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    The template tree is fitted on labels derived from each page's content; see ``label_pages``.
    """
    pages = read_table(spark, data_dir, "pages")
    tree = fit_template_tree(label_pages(pages), F.col("is_bad"))
    return tree.judge(pages.select("page_id", "url"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the four base PII kinds, plus all spans as text."""
    pii_df = pii.detect_pii(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents and return per-document stats."""
    deduplicated = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(encode_utf8("kept_text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return per-document stats.

    ``shares_passage`` is true if the document shares more than 50 consecutive words with another
    document, regardless of their length in bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    shared_passage_docs = suffix_dedup.find_docs_with_shared_passages(docs).withColumn(
        "shares_passage", F.lit(True)
    )
    n_bytes = F.length(encode_utf8()).cast("long")
    removal_stats = suffix_dedup.remove_repeated_substrings(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return removal_stats.join(shared_passage_docs, "doc_id", "left").fillna(
        False, ["shares_passage"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the curriculum samples from each document, and its first position."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize_parquet(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    curriculum = build_curriculum(
        doc_sizes, assign_source_schedules(doc_sizes), F.col("size")
    )
    return curriculum.filter("nvl(epoch, 0) = 0").selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "position AS first_position"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the words covered by benchmark 10-grams and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate cluster (Hamming distance <= 3)."""
    clusters = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the quarter held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~_is_in_fold(2, 4))).predict(docs)
    return predictions.select(
        "doc_id", _is_in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard similarity >= 80% on word bigrams)."""
    docs = read_table(spark, data_dir, "documents")
    clusters = minhash.cluster_near_duplicates(docs, shingle_words=2)
    return clusters.withColumn("kept", F.expr("doc_id <=> component_id"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, ten iterations) and return each embedding's cluster with inertia metrics."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        embeddings, n_clusters=8, dimension=64, rounds=10, seed=3
    )
    cluster_stats = clustering.clusters().select(
        "cluster",
        F.col("inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).try_cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = clustering.assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words with 100+ occurrences."""
    counts = phrases.count_phrases(
        read_table(spark, data_dir, "documents"), 100, max_words=5
    )
    return phrases.rank_top_collocations(phrases.collocations(counts), 2000).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``.

    A null id yields null, so the row is scored but is in neither the training nor the holdout set.
    """
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
