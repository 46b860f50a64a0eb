"""Credentials in text, told apart by how widely each one is copied.

A key that many unrelated owners carry is an example from some manual; a key
that only one owner has is probably live.  Every candidate's hash is therefore
counted over the whole corpus by distinct repositories and owners before a
verdict is given.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds in reporting order: pattern, the group that holds the secret itself,
# and the least length of that group.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
# Kinds with a recognisable form. An opaque token has none and counts only
# where the corpus shows it to be owner-specific.
FORMATTED = ("assign", "access", "hex")
# What identifies a document: its id and the hash of its text.
ROW = ("doc_id", "text_key")
MASK = "[secret]"


def _hits(text: Column, number: int, pattern: str, group: int) -> Column:
    """Matches of one kind: text between matches is measured, so places follow by summing."""
    found = F.transform(
        F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group))),
        lambda z, i: F.struct(F.lit(number).alias("kind"), i.alias("i"), z["0"].alias("gap"),
                              F.length(z["1"]).alias("width"), z["2"].alias("secret")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(
        "array<struct<kind:int,i:int,gap:int,width:int,secret:string>>"))


def _live_looking(secret: Column) -> Column:
    """Whether a secret neither calls itself an example nor only repeats a few characters.

    Filler such as ``xxxxxxxx`` has at most one different character in four.
    Long keys may be written in few symbols, so more than four are always enough.
    """
    different = F.size(F.array_distinct(F.split(secret, "")))
    return ((different > F.least(F.length(secret) / 4, F.lit(4)))
            & ~secret.rlike("(?i)example|changeme|placeholder|your[_-]"))


def secret_spans(docs: DataFrame, repository: str = "source", owner: str = "source",
                 example_owners: int = 3) -> DataFrame:
    """One row per secret found in ``docs`` (``doc_id``, ``text`` and the two columns named).

    Columns: ``doc_id``, ``text_key`` (hash of the text), ``kind``, ``start``
    and ``end`` in characters, ``secret_sha256``, ``n_repositories`` and
    ``n_owners`` holding that secret anywhere in the corpus, and ``verdict``:
    ``example`` if at least ``example_owners`` owners have it or it is plain
    filler or a placeholder, else ``live``.  Opaque tokens are kept only when live and
    clear of other spans.

    A NULL text holds nothing; a NULL repository or owner counts as one of its
    own; rows that repeat both id and text are reported once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                         F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                         F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                         F.explode(F.concat(*[_hits(text, n, p, g) for n, (p, g, _) in enumerate(KINDS.values())]))
                         .alias("hit"))
             .select("doc_id", "text_key", "repository", "owner", "hit.*")
             .where(F.col("width").isNotNull())
             .distinct())

    row = ROW
    # The same document may be listed under several owners; its places are then found once for each.
    upto = Window.partitionBy(*row, "kind", "owner", "repository").orderBy("i")
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS.values()]), F.col("kind") + 1)
    opaque = F.col("kind") == list(KINDS).index("opaque")
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[a-z]") & F.col("secret").rlike("[A-Z]")
    placed = (found.withColumn("end", F.sum(F.col("gap") + F.col("width")).over(upto))
              .withColumn("start", F.col("end") - F.col("width"))
              .where((F.length("secret") >= least) & (~opaque | mixed))
              .select(*row, "repository", "owner", "kind", "start", "end",
                      F.sha2("secret", 256).alias("secret_sha256"), _live_looking(F.col("secret")).alias("genuine"))
              .distinct())

    holders = (placed.select("secret_sha256", "repository", "owner").distinct()
               .groupBy("secret_sha256")
               .agg(F.count_distinct("repository").alias("n_repositories"),
                    F.count_distinct("owner").alias("n_owners")))
    judged = (placed.drop("repository", "owner").distinct().join(holders, "secret_sha256")
              .withColumn("verdict", F.when((F.col("n_owners") >= example_owners) | ~F.col("genuine"), "example")
                          .otherwise("live"))
              .where(~opaque | (F.col("verdict") == "live")))

    # An opaque token that touches a formatted secret is that secret.
    before = Window.partitionBy(*row).orderBy("start", "kind")
    after = Window.partitionBy(*row).orderBy(F.desc("start"), "kind")
    formatted_end = F.max(F.when(~opaque, F.col("end"))).over(before)
    formatted_start = F.min(F.when(~opaque, F.col("start"))).over(after)
    return (judged.withColumn("_end", formatted_end).withColumn("_start", formatted_start)
            .where(~opaque | (F.coalesce("_end", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("_start", F.col("end")) >= F.col("end")))
            .select(*row, F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1).alias("kind"),
                    F.col("kind").alias("kind_no"), "start", "end", "secret_sha256",
                    "n_repositories", "n_owners", "verdict"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``ROW`` that also matches documents without an id."""
    return left.doc_id.eqNullSafe(right.doc_id) & (left.text_key == right.text_key)


def secrets_per_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Counts and the list of spans for every document, also those without any.

    Spans read ``kind:start:end``, by start and then kind. ``formatted_spans``
    leaves out opaque tokens; ``n_live`` counts the spans judged live.
    """
    shown = F.concat_ws(":", "kind", "start", "end")
    item = F.struct("start", "kind_no", "end", shown.alias("shown"), (F.col("kind") != "opaque").alias("formatted"))
    kinds = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS]
    per_doc = (spans.groupBy(*ROW)
               .agg(*kinds, F.count_if(F.col("verdict") == "live").alias("n_live"),
                    F.array_sort(F.collect_list(item)).alias("items"))
               .select(*ROW, *[f"n_{k}" for k in KINDS], "n_live",
                       F.array_join(F.transform("items", lambda x: x["shown"]), ",").alias("spans"),
                       F.array_join(F.transform(F.filter("items", lambda x: x["formatted"]), lambda x: x["shown"]), ",")
                       .alias("formatted_spans")))
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    counts = [F.coalesce(per_doc[c], F.lit(0)).cast("long").alias(c) for c in [f"n_{k}" for k in KINDS] + ["n_live"]]
    return (keys.join(per_doc, same_row(keys, per_doc), "left")
            .select(keys.doc_id, *counts, *[F.coalesce(per_doc[c], F.lit("")).alias(c)
                                            for c in ("spans", "formatted_spans")]))


def mask_live_secrets(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``MASK``; examples stay.

    Only documents in which some pattern matches meet the table of spans; the
    others pass through without a shuffle.
    """
    live = spans.where(F.col("verdict") == "live")
    so_far = Window.partitionBy(*ROW).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (live.withColumn("from", F.coalesce(F.max("end").over(so_far), F.lit(0)))
            .groupBy(*ROW)
            .agg(F.array_sort(F.collect_list(F.when((F.col("start") >= F.col("from")) | (F.col("from") == 0),
                                                    F.struct("from", F.col("start").alias("to"))))).alias("kept"),
                 F.max("end").alias("rest")))
    any_pattern = F.lit(False)
    for pattern, _, _ in KINDS.values():
        any_pattern = any_pattern | F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    keyed = docs.where(any_pattern).withColumn("text_key", F.xxhash64("text"))
    pieces = F.transform(cuts.kept, lambda k: F.substring(keyed.text, k["from"] + 1, k["to"] - k["from"]))
    masked = F.concat(F.array_join(F.array_append(pieces, F.lit("")), MASK),
                      F.substring(keyed.text, cuts.rest + 1, F.length(keyed.text)))
    changed = (keyed.join(cuts, same_row(keyed, cuts), "left")
               .select(*[F.coalesce(masked, keyed.text).alias(c) if c == "text" else keyed[c] for c in docs.columns]))
    return docs.where(~any_pattern).unionByName(changed)
