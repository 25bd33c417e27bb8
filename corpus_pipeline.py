"""Build a mixed, tokenized training corpus from raw documents in five stages.

Each stage reads the full output of the previous one. Results are materialized as Parquet in shared
storage, so losing an executor does not recompute completed stages. Part of `storescan.llm`.
"""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storescan.llm.columns import pack_row, unpack_row
from storescan.llm.language import filter_by_language, fit_language_filters
from storescan.llm.mixing import mix_sources, round_robin_weights
from storescan.llm.near_duplicates import drop_near_duplicates
from storescan.llm.pseudonyms import pseudonymize
from storescan.llm.queries import (
    SECRET_CONF_KEY,
    SOURCE_WEIGHTS,
    DEMO_SECRET,
    tokenize_with_checksums,
    get_pseudonym_secret,
    read_table,
)
from storescan.session import build_session
from storescan.sources.scratch import MaterializationScope, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match none.

    Null and empty texts are dropped, long texts are not truncated, and duplicate rows get the same
    result. Rows without `lang` are filtered but not used for training. If no row is labelled, all
    texts containing a letter are kept, with a warning. Extra columns pass through, and empty input
    yields empty output.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Null and empty texts never match, and long texts are not truncated. Duplicate rows that contain
    words are reduced to one. Extra columns pass through, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so `n_chars` remains accurate.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full. Extra columns pass through, and empty input yields empty output.
    """
    pseudonymized_df = pseudonymize(
        pack_row(docs, text=col("text")), get_pseudonym_secret(spark)
    )
    updated_row = col("row").withField("text", col("text"))
    return unpack_row(pseudonymized_df.select(updated_row.alias("row")), {})


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words.

    Null and empty texts have no words and are dropped. Long texts are never split, duplicate rows
    are sampled together, and null counts as its own source. Extra columns pass through, and empty
    input yields empty output.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and decode it again to compute a round-trip checksum.

    Returns one row per input row, including duplicates. Null and empty texts have no tokens, and
    long texts are not truncated. Only the `doc_id`, `lang` and `source` input columns are kept.
    Empty input yields empty output.
    """
    return tokenize_with_checksums(docs, "lang", "source")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized corpus."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with MaterializationScope() as scope:
        for _, stage in upstream_stages:
            docs = scope.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--secret-file", type=Path, help="holds the secret for the pseudonyms"
    )
    options = parser.parse_args(argv)
    spark = build_session(options.local)
    if options.secret_file:
        spark.conf.set(SECRET_CONF_KEY, options.secret_file.read_text().strip())
    if get_pseudonym_secret(spark) in ("", DEMO_SECRET):
        parser.error(
            f"give a secret for the pseudonyms, in --secret-file or as {SECRET_CONF_KEY}"
        )
    docs = read_table(spark, options.tables)
    if docs.dropna(subset=["lang", "text"]).isEmpty() and not docs.isEmpty():
        parser.error("no document has a lang, so no language can be learned")
    run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
