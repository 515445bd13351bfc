"""Match marketing contacts to CRM accounts by company name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revflow.session import written_copy


def company_key(name: Column | str) -> Column:
    """A company name in lower case, with single spaces and none outside; blank gives null."""
    key = F.trim(F.regexp_replace(F.lower(name), "[ \\t\\n\\r]+", " "))
    return F.when(key != "", key)


def contact_account_match(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every contact, whether accounts have the company name that it gave.

    ``full``: the whole name is equal; ``short``: only the beginning of the
    account's name, up to a space, as when the legal form is left out.
    ``account_id`` is set when exactly one account matches.  Every account is
    filed under its name and each shorter form of it, so that one equality
    join finds both kinds.
    """
    named = accounts.select("account_id", company_key("account_name").alias("name")).filter("name is not null")
    words = F.split("name", " ")
    shorter = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    filed = named.select("account_id", "name", F.explode(shorter).alias("key"))
    whole = F.col("key") == F.col("name")
    found = filed.groupBy("key").agg(
        F.count_if(whole).alias("_full"), F.min(F.when(whole, F.col("account_id"))).alias("_full_id"),
        F.count_if(~whole).alias("_short"), F.min(F.when(~whole, F.col("account_id"))).alias("_short_id"),
    )
    asked = contacts.select("hs_contact_id", company_key("account_name_freetext").alias("key"))
    kind = F.when(F.col("_full") > 0, "full").when(F.col("_short") > 0, "short").otherwise("none")
    count = F.when(F.col("_full") > 0, F.col("_full")).otherwise(F.coalesce("_short", F.lit(0)))
    return asked.join(found, "key", "left").select(
        "hs_contact_id", kind.alias("match_kind"), count.alias("candidates"),
        F.when(count == 1, F.coalesce("_full_id", "_short_id")).alias("account_id"),
    )


def _pieces(names: DataFrame) -> DataFrame:
    """``names`` of two characters or more with their distinct pairs of neighbouring characters."""
    pairs = lambda letters: F.transform(F.sequence(F.lit(0), F.size(letters) - 2), lambda i: F.concat(letters[i], letters[i + 1]))
    split = F.transform(F.array(F.split("name", "")), pairs)[0]
    return names.filter(F.length("name") > 1).withColumn("pieces", F.array_distinct(split))


def near_names(left: DataFrame, right: DataFrame, least_percent: int = 60) -> DataFrame:
    """Pairs of names that have at least ``least_percent`` of their pieces in common.

    Both sides hold distinct values of ``name``.  Gives ``left_name``,
    ``right_name`` and ``similarity``: pieces in both over pieces in either.  If
    two names are that similar, they share one of the rarest pieces of each: all
    but so many as may be missing.  Only names that do are compared.
    """
    sides = _pieces(left).withColumn("side", F.lit(0)).unionByName(_pieces(right).withColumn("side", F.lit(1)))
    sides = written_copy(sides.select("side", "name", "pieces"), "name-pieces")
    used = sides.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    by_rarity = sides.select("side", "name", F.size("pieces").alias("size"), F.explode("pieces").alias("piece")).join(used, "piece").groupBy(
        "side", "name", "size"
    ).agg(F.sort_array(F.collect_list(F.struct("uses", "piece"))).alias("rare"))
    # A similar name has at least this share of the pieces, so one of the others and one more is shared.
    needed = F.ceil(F.col("size") * least_percent / 100 - F.lit(1e-9))
    keys = by_rarity.select("side", "name", "size", F.explode(F.slice("rare", 1, (F.col("size") - needed + 1).cast("int"))).alias("key")).select(
        "side", "name", "size", "key.piece"
    )
    ours = keys.filter("side = 0").select("piece", F.col("name").alias("left_name"), F.col("size").alias("left_size"))
    theirs = keys.filter("side = 1").select("piece", F.col("name").alias("right_name"), F.col("size").alias("right_size"))
    fits = (F.col("left_size") * 100 >= F.col("right_size") * least_percent) & (F.col("right_size") * 100 >= F.col("left_size") * least_percent)
    candidates = ours.join(theirs, "piece").filter(fits).select("left_name", "right_name").distinct()
    pieces = lambda side, prefix: sides.filter(F.col("side") == side).select(F.col("name").alias(f"{prefix}_name"), F.col("pieces").alias(f"{prefix}_pieces"))
    both = candidates.join(pieces(0, "left"), "left_name").join(pieces(1, "right"), "right_name")
    shared = both.withColumn("shared", F.size(F.array_intersect("left_pieces", "right_pieces")))
    either = F.size("left_pieces") + F.size("right_pieces") - F.col("shared")
    return shared.filter(F.col("shared") * 100 >= either * least_percent).select("left_name", "right_name", (F.col("shared") / either).alias("similarity"))


def company_name_near_match(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account names that resemble company names which match no account as typed, with the rows that have each."""
    unmatched = contact_account_match(contacts, accounts).filter("match_kind = 'none'").select("hs_contact_id").distinct()
    typed = contacts.join(unmatched, "hs_contact_id", "left_semi").groupBy(company_key("account_name_freetext").alias("name"))
    typed = written_copy(typed.agg(F.count(F.lit(1)).alias("contacts")).filter("name is not null"), "typed-names")
    known = accounts.groupBy(company_key("account_name").alias("name")).agg(F.count(F.lit(1)).alias("accounts")).filter("name is not null")
    near = near_names(typed.select("name"), known.select("name"))
    return near.join(typed.withColumnRenamed("name", "left_name"), "left_name").join(known.withColumnRenamed("name", "right_name"), "right_name").select(
        F.col("left_name").alias("contact_name"), F.col("right_name").alias("account_name"), "similarity", "contacts", "accounts"
    )
