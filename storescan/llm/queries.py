"""Predefined reports that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from storescan.llm import byte_bpe
from storescan.llm.html_text import (
    extract_main_text,
    fit_feature_weights,
    auto_label_pages,
)
from storescan.llm.language import identify_language, fit_language_filters
from storescan.llm.mixing import plan_mix, round_robin_weights
from storescan.llm.near_duplicates import find_near_duplicates
from storescan.llm.pivot_search import quantize_vector, top_inner_products
from storescan.llm.prefix_trie import index_turns, build_prefix_trie, with_last_turns
from storescan.llm.pseudonyms import pseudonymize
from storescan.llm.quality import evaluate_quality
from storescan.llm.repeats import remove_repeated_substrings
from storescan.llm.secret_scan import BASE_RULES, find_secrets
from storescan.llm.url_rules import ALLOW, BLOCK, UrlRule, apply_url_rules
from storescan.llm.whitening import fit_whitening, whiten

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SECRET_CONF_KEY = "spark.storescan.pseudonyms.secret"
DEMO_SECRET = "published, so for trials only"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret.

    Falls back to the public demo secret if unset, in which case anyone can reverse the pseudonyms.
    """
    return spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical for its language and source."""
    return evaluate_quality(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    mix_plan = plan_mix(
        read_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    weights = fit_feature_weights(auto_label_pages(pages))
    return extract_main_text(pages, weights).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and a summary of the replacements."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_secret(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 200-byte substrings that occur more than once."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.cast("bigint").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors, col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return tokenize_with_checksums(read_table(spark, data_dir)).drop("ids")


def tokenize_with_checksums(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode each document to token `ids` with the production vocabulary, and add checksums."""
    tokenizer = byte_bpe.load_tokenizer(VOCABULARY_FILE)
    return byte_bpe.encode(
        docs, tokenizer, ("doc_id", *passthrough_cols), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *passthrough_cols,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by two-word shingles and flag the document kept from each cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir), shingle_words=2)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its last turn and the savings from sharing it."""
    conversations = read_table(spark, data_dir, "conversations")
    nodes = build_prefix_trie(index_turns(conversations)).nodes
    return with_last_turns(nodes, conversations).drop("turn_id", "node")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as 'kind:start:end', with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return concat_ws(",", formatted)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the top eight principal components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors, fit_whitening(vectors, vectors_per_pass=8)).select(
        "vec_id", "whitened"
    )
