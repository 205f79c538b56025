"""Identity resolution: link ids that share a contact detail into connected groups.

Records become ``(id, token)`` edges, one per normalised email and one per
normalised name with birthday; ids sharing a token are linked.  Each
id is tied to the least id of its tokens, and the resulting links are merged
by :mod:`atelier.operators.components`.  No pairs within a token are ever
emitted, so a token shared by millions of ids costs one aggregate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import normalize_name
from atelier.operators.components import connected_components


def contact_keys(records: DataFrame, id_col: str, name: str, birthday: str, email: str) -> DataFrame:
    """``(id, email_token, name_token, n)``: records grouped by id and normalised
    contact details, with how many records share them.  Exact repeats and
    spelling variants collapse map-side, so later steps read a compact table."""
    em = normalize_name(email)
    nm = normalize_name(name)
    name_token = F.when(nm.isNotNull() & F.col(birthday).isNotNull(), F.concat(nm, F.lit("|"), F.col(birthday).cast("string")))
    return (
        records.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), em.alias("email_token"), name_token.alias("name_token"))
        .groupBy("id", "email_token", "name_token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def contact_tokens(keys: DataFrame) -> DataFrame:
    """Distinct ``(id, token)`` edges from :func:`contact_keys`: one per email and per name with birthday."""
    by_email = keys.where(F.col("email_token").isNotNull()).select("id", F.concat(F.lit("e:"), "email_token").alias("token"))
    by_name = keys.where(F.col("name_token").isNotNull()).select("id", F.concat(F.lit("n:"), "name_token").alias("token"))
    return by_email.unionByName(by_name).distinct()


def linked_groups(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id, the component being the least id linked to it.

    ``ids`` holds column ``id``; ``edges`` holds ``(id, token)``.  Ids that share
    a token are tied to the least of them, then groups merge transitively.
    """
    least = edges.groupBy("token").agg(F.min("id").alias("least"))
    groups = connected_components(edges.join(least, "token"), "id", "least")
    return (
        ids.select("id").distinct()
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def resolve_identities(records: DataFrame, id_col: str, name: str, birthday: str, email: str) -> DataFrame:
    """One row per id: ``identity_id`` (least id of its group) and ``records`` (its row count).

    The records are read once into :func:`contact_keys` (checkpointed);
    record counts and link tokens both come from that compact table.
    """
    keys = contact_keys(records, id_col, name, birthday, email).checkpoint()
    counts = keys.groupBy("id").agg(F.sum("n").alias("records"))
    groups = linked_groups(counts.select("id"), contact_tokens(keys))
    return counts.join(groups, "id").select(
        F.col("id").alias(id_col), F.col("component").alias("identity_id"), "records"
    )
