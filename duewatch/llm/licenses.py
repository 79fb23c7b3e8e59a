"""Resolve each file's licence from its own text, falling back to the nearest licence file up the directory tree.

Text is read once and never shuffled. Inheritance joins distinct directories to their ancestors. The joins are salted
to avoid skew from a very large directory or a root with many subdirectories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from duewatch.llm.license_matching import LicenseMatcher
from duewatch.llm.license_texts import TEMPLATES
from duewatch.operators.joins import salted_join
from duewatch.sources.storage import materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = r"(?i)^(\w+[-_])?((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|html|lesser|lib))?$"


def _split_path(path: Column) -> Column:
    return F.filter(split(path, "/"), lambda part: ~part.isin("", "."))


def _directory(parts: Column, depth: Column) -> Column:
    return array_join(F.slice(parts, 1, greatest(depth, lit(0))), "/")


def _find_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``nearest`` licence file for each ``directory`` that contains one or has an ancestor that does."""
    license_id = coalesce("own.license", lit(UNRECOGNISED)).alias("license")
    best_file = F.min(
        struct(isnull("own"), -col("own.cosine"), license_id, "path", "own.cosine")
    )
    licenses = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_file.alias("file"))
    )
    parts = _split_path(col("directory"))
    ancestors = transform(
        sequence(lit(0), size(parts)), lambda depth: _directory(parts, depth)
    )
    directories = files.select("directory").dropna().distinct()
    directory_ancestors = directories.select(
        "directory", posexplode(ancestors).alias("depth", "ancestor")
    )
    candidates = salted_join(directory_ancestors, licenses, "ancestor", "directory")
    return candidates.groupBy("directory").agg(max_by("file", "depth").alias("nearest"))


def scan_licenses(
    files: DataFrame,
    matcher: LicenseMatcher | None = None,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, path and resolved ``license``, with provenance columns.

    ``origin`` is ``license_file``, ``header`` (any other file that declares a licence), ``inherited`` or ``none``.
    ``license_path`` and ``cosine`` give the declaring file and match similarity. ``stated`` lists all licences found
    in the row's own text. A licence file that matches no template resolves to ``NOASSERTION``, which is also inherited.
    If a directory has several licence files, the best match is used, with ties broken by licence and path.

    Paths are split on ``/`` and should start with the repository name if there are several. A row with a null path
    cannot inherit a licence, and null text declares none. Duplicate rows are preserved, ids are
    unconstrained, and other columns are not read.
    """
    parts = _split_path(col(path_column))
    scanned = files.select(
        col(id_column).alias("id"),
        col(path_column).alias("path"),
        _directory(parts, size(parts) - 1).alias("directory"),
        try_element_at(parts, lit(-1))
        .rlike(LICENSE_FILE)
        .eqNullSafe(True)
        .alias("is_license_file"),
        (matcher or LicenseMatcher(TEMPLATES)).matches(text_column).alias("stated"),
    )
    scanned = materialize(scanned).withColumn("own", get("stated", 0))
    joined = salted_join(
        scanned,
        _find_inherited_licenses(scanned),
        "directory",
        struct("id", "path"),
        "left",
    )

    def to_struct(origin: str, license_id: Column, path: str, cosine: str) -> Column:
        return struct(
            license_id.alias("license"),
            lit(origin).alias("origin"),
            col(path).alias("path"),
            cosine,
        )

    declared_fields = coalesce("own.license", lit(UNRECOGNISED)), "path", "own.cosine"
    resolved_license = (
        when(col("is_license_file"), to_struct("license_file", *declared_fields))
        .when(isnotnull("own"), to_struct("header", *declared_fields))
        .when(
            isnotnull("nearest"),
            to_struct(
                "inherited", col("nearest.license"), "nearest.path", "nearest.cosine"
            ),
        )
    )
    return joined.withColumn("verdict", resolved_license).select(
        *(
            col("id").alias(id_column),
            col("path").alias(path_column),
            "verdict.license",
        ),
        coalesce("verdict.origin", lit("none")).alias("origin"),
        *(
            col("verdict.path").alias("license_path"),
            "verdict.cosine",
            col("stated.license").alias("stated"),
        ),
    )
