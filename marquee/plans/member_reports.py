"""Member enrichment and the checks around it.

The enrichment swaps a member's numeric id for a UUID from a lookup table.
The other reports explain what the enrichment drops or multiplies (members
without a lookup row, lookup ids held twice, orphan lookup rows) and profile
the member records.

Joins: the member and lookup tables both grow with the user base, so no side
is broadcast by hint. Spark picks a sort-merge join and AQE switches to a
broadcast at run time when a side turns out small, and splits skewed keys.
Rows with a NULL id never match, so the anti joins set them aside before the
shuffle and add them back afterwards: a large NULL group never lands on one
reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import full_name, is_uuid_v4, run_date_text, strip_whitespace
from marquee.operators.components import connected_components
from marquee.session import new_run_dir
from marquee.sources.tables import read_table

ENRICHED_COLUMNS = ["date_issued", "user_id", "first_name", "last_name", "full_name",
                    "email", "gender"]


def enrich_users(members: DataFrame, lookup: DataFrame, run_date: dt.date) -> DataFrame:
    """Members stamped with the run date, with a full name and their lookup UUID.

    Ids match as exact text ('01' is not '1'); a member without a lookup row
    drops out and a lookup id held twice gives two rows.
    """
    m = members.select("id", "first_name", "last_name", "email", "gender")
    k = lookup.select("id", F.col("uuid").alias("user_id"))
    return m.join(k, "id", "inner").select(
        run_date_text(run_date).alias("date_issued"),
        "user_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email", "gender",
    )


def read_header_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A header CSV read with every column as a string (no schema inference)."""
    return spark.read.options(**{"header": True, "inferSchema": False, **options}).csv(path)


def enrich_users_from_csv(spark: SparkSession, members_path: str, lookup_path: str,
                          run_date: dt.date, **csv_options) -> DataFrame:
    """The enrichment job: read both inputs as header CSV, then enrich."""
    return enrich_users(read_header_csv(spark, members_path, **csv_options),
                        read_header_csv(spark, lookup_path, **csv_options), run_date)


ENRICH_USERS_SQL = """
SELECT '20240101' AS date_issued, k.uuid AS user_id, m.first_name, m.last_name,
       m.first_name || ' ' || m.last_name AS full_name, m.email, m.gender
FROM members m JOIN member_ids k ON m.id = k.id
"""


def _anti_keep_null(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key matches no right key; NULL keys never match, so
    they skip the shuffle and are added back."""
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    matched = left.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return matched.unionByName(left.where(F.col(key).isNull()))


def members_unmatched(members: DataFrame, lookup: DataFrame) -> DataFrame:
    return _anti_keep_null(members.select("id", "first_name", "last_name", "email"),
                           lookup, "id")


MEMBERS_UNMATCHED_SQL = """
SELECT id, first_name, last_name, email FROM members m
WHERE m.id IS NULL OR NOT EXISTS (SELECT 1 FROM member_ids k WHERE k.id = m.id)
"""


def lookup_orphan_ids(members: DataFrame, lookup: DataFrame) -> DataFrame:
    return _anti_keep_null(lookup.select("id", "uuid"), members, "id")


LOOKUP_ORPHAN_IDS_SQL = """
SELECT id, uuid FROM member_ids k
WHERE k.id IS NULL OR NOT EXISTS (SELECT 1 FROM members m WHERE m.id = k.id)
"""


def lookup_duplicate_ids(lookup: DataFrame) -> DataFrame:
    return (
        lookup.where(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("uuid").alias("uuids"))
        .where(F.col("rows") >= 2)
    )


LOOKUP_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT uuid) AS uuids FROM member_ids
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def members_dedup(members: DataFrame) -> DataFrame:
    return members.distinct()


MEMBERS_DEDUP_SQL = "SELECT DISTINCT * FROM members"


def member_email_duplicates(members: DataFrame) -> DataFrame:
    """Emails (case and surrounding white space ignored) held by two or more ids."""
    key = F.lower(strip_whitespace("email"))
    return (
        members.where(F.col("email").isNotNull() & F.col("id").isNotNull())
        .groupBy(key.alias("email_key"))
        .agg(F.countDistinct("id").alias("ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("ids") >= 2)
    )


MEMBER_EMAIL_DUPLICATES_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
       count(DISTINCT id) AS ids, count(*) AS rows
FROM members WHERE email IS NOT NULL AND id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def email_domain_counts(members: DataFrame) -> DataFrame:
    e = F.lower(strip_whitespace("email"))
    return (
        members.select(e.alias("e")).where(F.col("e").contains("@"))
        .groupBy(F.substring_index("e", "@", -1).alias("domain"))
        .agg(F.count(F.lit(1)).alias("members"))
    )


EMAIL_DOMAIN_COUNTS_SQL = """
WITH e AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM members)
SELECT split_part(e, '@', -1) AS domain, count(*) AS members FROM e
WHERE contains(e, '@') GROUP BY 1
"""


def gender_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("gender").agg(F.count(F.lit(1)).alias("members"))


GENDER_COUNTS_SQL = "SELECT gender, count(*) AS members FROM members GROUP BY gender"


def assign_uuid(spark: SparkSession, members: DataFrame, out_path: str | None = None) -> DataFrame:
    """Give every member row a new random version-4 UUID and write it out.

    The keys are random, so they are made stable by writing them once; the
    returned DataFrame reads the written table, never the random expression,
    so every later read and join sees the same keys.
    """
    out_path = out_path or new_run_dir(spark, "member-keys")
    (members.select("id", "first_name", "last_name", "email", F.uuid().alias("member_key"))
     .write.mode("errorifexists").parquet(out_path))
    return spark.read.parquet(out_path)


def member_daily_load(spark: SparkSession, members: DataFrame, lookup: DataFrame, run_date: dt.date,
                      out_dir: str) -> DataFrame:
    """Give every new member id a UUID, then enrich all members.

    Writes the extended lookup (id, uuid, is_new) to ``out_dir/lookup`` and,
    with the UUIDs read back from it, the enriched members to
    ``out_dir/enriched``. Returns the extended lookup. With that as the next
    run's lookup, known ids keep their UUIDs.
    """
    known = lookup.select("id").where(F.col("id").isNotNull()).distinct()
    fresh = (members.select("id").where(F.col("id").isNotNull()).distinct()
             .join(known, "id", "left_anti").select("id", F.uuid().alias("uuid"), F.lit(True).alias("is_new")))
    (lookup.select("id", "uuid", F.lit(False).alias("is_new")).unionByName(fresh)
     .write.mode("errorifexists").parquet(f"{out_dir}/lookup"))
    extended = spark.read.parquet(f"{out_dir}/lookup")
    enrich_users(members, extended, run_date).write.mode("errorifexists").parquet(f"{out_dir}/enriched")
    return extended


def uuid_format_issues(lookup: DataFrame) -> DataFrame:
    """Lookup rows whose uuid is missing or not a lower-case version-4 UUID."""
    issue = (F.when(F.col("uuid").isNull(), F.lit("missing"))
             .when(~is_uuid_v4("uuid"), F.lit("malformed")))
    return lookup.select("id", "uuid", issue.alias("issue")).where(F.col("issue").isNotNull())


UUID_FORMAT_CHECK_SQL = """
SELECT id, uuid, CASE WHEN uuid IS NULL THEN 'missing' ELSE 'malformed' END AS issue
FROM member_ids
WHERE uuid IS NULL OR NOT regexp_full_match(uuid,
  '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
"""


def quarantine_lookup(spark: SparkSession, lookup: DataFrame, out_dir: str) -> DataFrame:
    """Split the lookup into ``clean`` and ``quarantine`` tables under out_dir
    and return the quarantine table (id, uuid, issue) as written."""
    issue = (F.when(F.col("uuid").isNull(), F.lit("missing"))
             .when(~is_uuid_v4("uuid"), F.lit("malformed")))
    tagged = lookup.select("id", "uuid", issue.alias("issue"))
    tagged.where(F.col("issue").isNull()).drop("issue").write.parquet(f"{out_dir}/clean")
    tagged.where(F.col("issue").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def person_lookup(members: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per member id of either table, with the person it belongs to
    and one UUID for all ids of that person.

    Ids are one person's if members with them share an e-mail address (case and
    outer white space don't matter) or if they spell the same number, as '7'
    and ' 007' do, through any number of steps. ``person_id`` is the
    person's smallest id, ``uuid`` the smallest that the lookup has for any of
    the ids, in lower case; NULL if it has none.
    """
    ids = members.select("id").unionByName(lookup.select("id")).where("id IS NOT NULL").distinct()
    trimmed = strip_whitespace("id")
    number = F.when(trimmed.rlike(r"\A[0-9]+\z"), F.regexp_replace(trimmed, r"\A0+(?=[0-9])", ""))
    # An id that spells no number is linked with itself, so that none is left out.
    spelled = ids.select("id", F.coalesce(F.concat(F.lit("number "), number), F.concat(F.lit("id "), "id")).alias("key"))
    email = F.lower(strip_whitespace("email"))
    written = members.where(email != "").select("id", F.concat(F.lit("email "), email).alias("key"))
    people = connected_components(spelled.unionByName(written))
    uuids = (lookup.where("uuid IS NOT NULL").join(people, "id").groupBy("component")
             .agg(F.min(F.lower("uuid")).alias("uuid")))
    return people.join(uuids, "component", "left").select("id", F.col("component").alias("person_id"), "uuid")


# ---------------------------------------------------------------------------
# Runners over a warehouse folder.

RUN_DATE = dt.date(2024, 1, 1)


def _members(spark, base):
    return read_table(spark, base, "members")


def _lookup(spark, base):
    return read_table(spark, base, "member_ids")


def members_unmatched_job(spark: SparkSession, base: str) -> DataFrame:
    return members_unmatched(_members(spark, base), _lookup(spark, base))


def lookup_orphan_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return lookup_orphan_ids(_members(spark, base), _lookup(spark, base))


def lookup_duplicate_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return lookup_duplicate_ids(_lookup(spark, base))


def members_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return members_dedup(_members(spark, base))


def member_email_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    return member_email_duplicates(_members(spark, base))


def email_domain_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return email_domain_counts(_members(spark, base))


def gender_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return gender_counts(_members(spark, base))


def assign_uuid_job(spark: SparkSession, base: str) -> DataFrame:
    return assign_uuid(spark, _members(spark, base))


def member_daily_load_job(spark: SparkSession, base: str) -> DataFrame:
    return member_daily_load(spark, _members(spark, base), _lookup(spark, base), RUN_DATE,
                             new_run_dir(spark, "member-load"))


def uuid_format_check_job(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_lookup(spark, _lookup(spark, base), new_run_dir(spark, "lookup-check"))


def person_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    return person_lookup(_members(spark, base), _lookup(spark, base))
