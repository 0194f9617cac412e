"""Find credentials and tell live-looking ones from copied examples.

Candidates are matched in every text. Their hashes are then counted over
the whole corpus by distinct owners and repositories: a value that many
owners hold, or that one owner holds in many repositories, is an example
copied from documentation; one that stays in few places looks like a
credential in use.

Runs on DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import read_table

# Pattern, group that holds the secret, least characters of that group.
# "access" and "hex" need no further check of their length.
PATTERNS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Long mixed strings of no known form: reported only where owner counts make them look live.
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
KIND_ORDER = {kind: i for i, kind in enumerate(PATTERNS)}
MIXED_TEXT = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"


def _measured(kind: str, least: int) -> Callable[[Column], Column]:
    """Lengths of a match and of the text before it, and the secret's hash."""

    def of(x: Column) -> Column:
        kept = F.length(x["secret"]) >= least
        if kind == "opaque":
            kept = kept & x["secret"].rlike(MIXED_TEXT)
        return F.struct(
            F.length(x["gap"]).alias("gap"),
            F.coalesce(F.length(x["found"]), F.lit(0)).alias("length"),
            F.xxhash64(x["secret"]).alias("secret"),
            F.coalesce(kept, F.lit(False)).alias("kept"),
        )

    return of


def candidates(docs: DataFrame) -> DataFrame:
    """One row per document: row_id, doc_id, owner, repository and ``hits``,
    for each kind the lengths around each match and the secret's hash.

    ``docs``: doc_id, text, owner, repository.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        gaps = F.split(text, pattern, -1)
        hits = F.transform(F.arrays_zip(found.alias("found"), secret.alias("secret"), gaps.alias("gap")), _measured(kind, least))
        columns.append(F.when(text.rlike(pattern), hits).alias(kind))
    return docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "owner", "repository", *columns)


def spans(found: DataFrame) -> DataFrame:
    """Each kept match: row_id, owner, repository, kind, start, end (code
    points, end exclusive) and the secret's hash."""
    kinds = F.explode(
        F.filter(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("hits")) for k in PATTERNS]),
            lambda x: x["hits"].isNotNull(),
        )
    ).alias("of")
    hits = found.select("row_id", "owner", "repository", kinds).select(
        "row_id", "owner", "repository", "of.kind", F.posexplode("of.hits").alias("place", "hit")
    )
    upto = Window.partitionBy("row_id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("hit.gap") + F.col("hit.length")).over(upto)
    return (
        hits.withColumn("end", end)
        .filter("hit.kept")
        .select("row_id", "owner", "repository", "kind", (F.col("end") - F.col("hit.length")).alias("start"), "end", "hit.secret")
    )


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every secret."""
    holders = found.groupBy("secret", "owner", "repository").agg(F.count("*").alias("n"))
    owners = holders.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, example_owners: int = 3, example_repositories: int = 10) -> DataFrame:
    """All documents with their credentials.

    ``docs``: doc_id, text, owner, repository. A secret held by
    ``example_owners`` owners or more, or found in ``example_repositories``
    repositories or more, counts as a copied example. Returns
    doc_id, ``spans`` (array of start, kind_order, kind, end, live) in order
    of start. Null texts are empty; a null owner or repository counts as one
    more owner or repository; repeated rows each keep their row. An empty
    table gives an empty result.
    """
    found = stored(candidates(docs), "secret-candidates")
    marked = stored(spans(found), "secret-spans")
    joined = marked.join(ownership(marked), "secret")
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    order = F.element_at(F.create_map(*[F.lit(x) for kv in KIND_ORDER.items() for x in kv]), F.col("kind"))
    per_row = (
        joined.filter((F.col("kind") != "opaque") | live)
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("kind_order"), "kind", "end", live.alias("live")))).alias("spans"))
    )
    rows = found.select("row_id", "doc_id").join(per_row, "row_id", "left")
    none = F.array().cast(per_row.schema["spans"].dataType)
    return rows.select("doc_id", F.coalesce("spans", none).alias("spans"))


def written(spans_column: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents. A source stands for an owner, its texts
    in one language for a repository."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.col("source").alias("owner"), F.col("lang").alias("repository"))
    found = find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
