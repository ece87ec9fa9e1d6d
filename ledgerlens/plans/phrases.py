"""New training phrases for the classifier, found in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_text, text_tokens


def suggest_phrases(ledger: DataFrame, phrases: DataFrame) -> DataFrame:
    """Runs of words in descriptions that no training phrase has, with the category customers give them.

    ``ledger`` has ``account_id``, ``description`` and ``category`` (null where a tag names none). A run is as long
    as possible: ``UPI/KESTREL BAKEHOUSE 4471`` gives ``kestrel bakehouse`` if only ``upi`` is known.
    Single letters are no words. An entry counts once for each distinct run in it. ``category`` is the
    most frequent one, the alphabetically first of several, or null.

    Words are looked up once per distinct wording, not per entry.
    """
    words = text_tokens(normalize_text(F.col("description")))
    used = ledger.select("account_id", "category", F.array_join(words, " ").alias("wording")).where("wording <> ''")
    used = used.groupBy("wording", "account_id", "category").agg(F.count(F.lit(1)).alias("n"))
    known = phrases.select(F.explode(text_tokens(normalize_text(F.col("text")))).alias("word")).distinct().withColumn("known", F.lit(True))
    placed = used.select("wording").distinct().select("wording", F.posexplode(F.split("wording", " ")).alias("at", "word"))
    # A known word becomes a mark that no word contains; what lies between marks are the runs.
    shown = F.when(F.col("known"), F.lit("#")).otherwise(F.col("word"))
    marked = placed.join(known, "word", "left").groupBy("wording").agg(F.array_sort(F.collect_list(F.struct("at", shown.alias("shown")))).alias("parts"))
    runs = F.regexp_extract_all(F.array_join("parts.shown", " "), F.lit("[a-z]+(?: [a-z]+)*"), 0)
    found = marked.select("wording", F.explode(F.array_distinct(runs)).alias("phrase"))
    counted = used.join(found, "wording").groupBy("phrase", "account_id", "category").agg(F.sum("n").alias("n"))
    accounts = counted.groupBy("phrase").agg(F.sum("n").alias("n_entries"), F.count_distinct("account_id").alias("n_accounts"))
    tags = counted.where(F.col("category").isNotNull()).groupBy("phrase", "category").agg(F.sum("n").alias("n"))
    first = tags.groupBy("phrase").agg(F.min(F.struct(-F.col("n"), "category")).alias("first"))
    return accounts.join(first, "phrase", "left").select("phrase", "n_entries", "n_accounts", "first.category")
