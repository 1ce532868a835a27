"""Build packed training sequences from raw documents: filter by quality, deduplicate, redact secrets, pack.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, whatever their names. Null text is treated as an empty string, and empty input produces
empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import resolve_output_dir
from farmtally.llm.jobs import checksum_pieces, fit_on_training_split
from farmtally.llm.packing import pack_documents
from farmtally.llm.quality import score_quality
from farmtally.llm.secret_scan import scan_secrets
from farmtally.llm.simhash import drop_near_duplicates
from farmtally.llm.tables import read_table, table_path
from farmtally.session import build_session
from farmtally.sources.arrivals import fingerprint_files
from farmtally.sources.files import Folder

_ORIGIN_FILE = "_origin.txt"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the compression classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    model = fit_on_training_split(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(_wrap_rows_in_struct(docs), model)
        .filter(F.col("predicted") == 1)
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars`` for the affected documents."""
    doc = F.col("doc").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars",
            F.when(F.size("spans") > 0, length).otherwise(F.col("doc.n_chars")),
        )
    return (
        scan_secrets(_wrap_rows_in_struct(docs))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1,024-token sequence."""
    return checksum_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a Parquet directory named for its stage.

    Stage outputs are published atomically, and a rerun with the same ``output_dir`` resumes after the last completed
    stage. The ``output_dir`` is rejected if the document or label files have changed since the earlier run.
    """
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    if output_dir:
        _claim_output_folder(
            folder,
            fingerprint_files(
                spark, [table_path(sf_dir, name) for name in ("documents", "labels")]
            ),
        )
    for name, stage in STAGES:
        if not folder.exists(name):
            with folder.draft() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(folder.path_of(staging_dir))
                folder.publish(staging_dir, name)
        docs = spark.read.parquet(folder.path_of(name))
    return docs


def _claim_output_folder(folder: Folder, input_fingerprint: str) -> None:
    if not folder.exists(_ORIGIN_FILE):
        folder.create_text(_ORIGIN_FILE, input_fingerprint)
    elif folder.read_text(_ORIGIN_FILE) != input_fingerprint:
        raise FileExistsError(
            f"{folder.path} holds the results of other documents or labels; choose a new folder"
        )


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its text, so operator output columns cannot overwrite document columns."""
    return docs.select("text", F.struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
