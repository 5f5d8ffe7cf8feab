"""Candidate records to profiles and to the local candidate cache.

Fields come under several aliases, flat or inside a nested ``candidate``
object.  "First non-empty" follows the feed producer's truthiness: an absent
key, null, '', 0, false, an empty list and an empty object are all skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions.text import strip_ws
from jobsift.operators.asof import latest_before
from jobsift.sinks.tables import write_snapshot


def field(record: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent."""
    return F.try_variant_get(record, path, "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def truthy(v: Column) -> Column:
    """False for absent, null, '', 0, false, [] and {}; true otherwise."""
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    is_array = kind.startswith("ARRAY")
    is_object = kind.startswith("OBJECT")
    is_scalar_number = ~is_array & ~is_object & ~kind.isin("STRING", "BOOLEAN", "VOID")
    falsy = (F.is_variant_null(v)
             | ((kind == "STRING") & (text == ""))
             | ((kind == "BOOLEAN") & (text == "false"))
             | (is_scalar_number & (F.try_variant_get(v, "$", "double") == 0))
             | (is_array & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
             | (kind == "OBJECT<>"))
    return v.isNotNull() & ~F.coalesce(falsy, F.lit(False))


def first_nonempty(record: Column, paths: list[str]) -> Column:
    return F.coalesce(*[F.when(truthy(field(record, p)), field(record, p)) for p in paths])


def as_text(v: Column) -> Column:
    """Text of a scalar variant (strings as they are, numbers in JSON form)."""
    kind = _kind(v)
    return F.when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.to_json(v)) \
        .otherwise(F.try_variant_get(v, "$", "string"))


def as_text_list(v: Column) -> Column:
    """A list as the text of its elements; a scalar as a one-element list, never split."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(arr.isNotNull(), F.transform(arr, as_text)) \
        .when(v.isNotNull(), F.array(as_text(v)))


def enable_flag(record: Column) -> Column:
    """Whether extraction is on for a record: a missing or null flag means that it is, others go by truthiness."""
    v = field(record, "$.run_extract_jobs")
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(True)).otherwise(truthy(v))


def normalize_candidates(records: DataFrame, *more: Column) -> DataFrame:
    """Feed records (``record`` VARIANT) to search profiles, with ``more`` columns; records without locations dropped."""
    r = F.col("record")
    cid_present = field(r, "$.candidate_id").isNotNull()
    id_present = field(r, "$.id").isNotNull()

    def text_or_none(path):
        v = field(r, path)
        return F.when(F.is_variant_null(v), F.lit("None")).otherwise(as_text(v))

    candidate_id = (F.when(cid_present, text_or_none("$.candidate_id"))
                    .when(id_present, text_or_none("$.id"))
                    .otherwise(F.lit("unknown")))
    name = F.coalesce(as_text(first_nonempty(r, ["$.full_name", "$.name", "$.candidate.full_name"])), F.lit(""))
    username = F.coalesce(as_text(first_nonempty(
        r, ["$.board_username", "$.email", "$.candidate.board_username", "$.candidate.email"])), F.lit(""))
    locations = F.coalesce(as_text_list(first_nonempty(
        r, ["$.locations", "$.zipcodes", "$.zip_code", "$.zipcode",
            "$.candidate.zip_code", "$.candidate.zipcode"])), F.array().cast("array<string>"))
    kw_v = first_nonempty(r, ["$.keywords", "$.skills", "$.candidate.keywords", "$.candidate.skills"])
    kw_arr = F.try_variant_get(kw_v, "$", "array<variant>")
    split_kw = F.filter(F.transform(F.split(as_text(kw_v), ","), strip_ws), lambda s: s != F.lit(""))
    keywords = F.when(kw_arr.isNotNull(), F.transform(kw_arr, as_text)).when(kw_v.isNotNull(), split_kw)
    defaults = F.array(*[F.lit(k) for k in rules.DEFAULT_FEED_KEYWORDS])
    keywords = F.when(F.coalesce(F.size(keywords), F.lit(0)) > 0, keywords).otherwise(defaults)
    flag_v = field(r, "$.run_extract_jobs")
    flag = F.when(flag_v.isNull(), F.lit(True)).otherwise(F.try_variant_get(flag_v, "$", "boolean"))
    out = records.select(
        "response_id", "position", "fetched_at",
        candidate_id.alias("candidate_id"), name.alias("name"), username.alias("username"),
        keywords.alias("keywords"), locations.alias("locations"), flag.alias("run_extract_jobs"), *more)
    return out.filter(F.size("locations") > 0)


def cache_rows(records: DataFrame) -> DataFrame:
    """Feed records to cache rows (one per record); records without an id are skipped."""
    r = F.col("record")
    nested = field(r, "$.candidate")
    nested_is_object = F.coalesce(_kind(nested).startswith("OBJECT"), F.lit(False))

    def first(keys):
        vals = []
        for k in keys:
            if k.startswith("c."):
                key = k[2:]
                v = F.when(nested_is_object, field(r, f"$.candidate.{key}")).otherwise(field(r, f"$.{key}"))
            else:
                v = field(r, f"$.{k}")
            vals.append(F.when(truthy(v), v))
        return F.coalesce(*vals)

    cid_v = F.when(field(r, "$.candidate_id").isNotNull(), field(r, "$.candidate_id")).otherwise(field(r, "$.id"))
    cid = F.when(~F.is_variant_null(cid_v), as_text(cid_v))
    name_present = field(r, "$.name").isNotNull()
    name = F.coalesce(as_text(first(["full_name", "c.full_name"])),
                      F.when(name_present, as_text(field(r, "$.name"))),
                      F.when(~name_present, F.lit("Unknown")))
    email = F.coalesce(as_text(first(["email", "c.email"])), F.lit(""))
    username = F.coalesce(as_text(first(["board_username", "c.board_username"])), email)
    zipcode = F.coalesce(as_text(first(["zip_code", "zipcode", "c.zip_code", "c.zipcode"])), F.lit(""))
    flag_v = field(r, "$.run_extract_jobs")
    flag_stored = flag_v.isNotNull() & ~F.coalesce(F.is_variant_null(flag_v), F.lit(False))
    rows = records.select(
        "response_id", "position", "fetched_at", cid.alias("candidate_id"), name.alias("name"),
        email.alias("email"), username.alias("username"), zipcode.alias("zipcode"),
        enable_flag(r).alias("run_extract_jobs"), flag_stored.alias("flag_stored"))
    return rows.filter(F.col("candidate_id").isNotNull() & (F.col("candidate_id") != ""))


CACHE_COLUMNS = ["candidate_id", "name", "email", "username", "zipcode", "run_extract_jobs", "created_at"]


def candidate_sync(rows: DataFrame) -> DataFrame:
    """Latest record per candidate (fetched_at, response_id, position); created_at the earliest.

    Partial ``max_by`` / ``min`` aggregates: a candidate that recurs in
    every response is combined on the map side.
    """
    order = F.struct("fetched_at", "response_id", "position")
    payload = F.struct("name", "email", "username", "zipcode", "run_extract_jobs", "flag_stored")
    return (rows.groupBy("candidate_id")
            .agg(F.max_by(payload, order).alias("w"), F.min("fetched_at").alias("created_at"))
            .select("candidate_id", "w.*", "created_at"))


def apply_sync(cache: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a later sync to a cache: updated candidates keep their created_at."""
    u = updates.alias("u")
    t = cache.select("candidate_id", F.col("created_at").alias("t_created_at"))
    merged = u.join(t, "candidate_id", "left").withColumn(
        "created_at", F.coalesce(F.col("t_created_at"), F.col("created_at"))).drop("t_created_at")
    untouched = cache.join(updates.select("candidate_id"), "candidate_id", "left_anti")
    return untouched.unionByName(merged.select(*cache.columns))


def flag_rows(synced: DataFrame) -> DataFrame:
    """The enable-flag table: candidates whose winning record stored a non-null flag."""
    return synced.filter("flag_stored").select("candidate_id", "run_extract_jobs")


def candidates_with_flags(cache: DataFrame, flags: DataFrame) -> DataFrame:
    """Cached candidates with their flag by a left join; a missing flag stays null."""
    return cache.select("candidate_id", "name", "email", "username", "zipcode").join(
        flags, "candidate_id", "left")


VERSION_COLUMNS = ["candidate_id", "version", "valid_from", "valid_to", "keywords", "locations", "run_extract_jobs"]


def profile_versions(records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Versions of each candidate's keywords, locations and enable flag, with the time each was valid.

    Feed records without a usable id are left out; of a candidate's records
    fetched at one time the last counts.  ``stored`` holds versions made from
    earlier records.  Records that are not later than a candidate's current
    version change nothing, so the same responses may come again.
    """
    profile = F.struct("keywords", "locations", F.col("enabled").alias("run_extract_jobs"))
    rows = (normalize_candidates(records, enable_flag(F.col("record")).alias("enabled"))
            .filter(~F.col("candidate_id").isin("", "None", "unknown"))
            .groupBy("candidate_id", F.col("fetched_at").alias("valid_from"))
            .agg(F.max_by(profile, F.struct("response_id", "position")).alias("profile"))
            .withColumn("number", F.lit(0)))
    if stored is not None:
        current = stored.filter(F.col("valid_to").isNull()).select(
            "candidate_id", "valid_from", F.struct("keywords", "locations", "run_extract_jobs").alias("profile"),
            F.col("version").alias("number"))
        since = current.select("candidate_id", F.col("valid_from").alias("since"))
        rows = (rows.join(since, "candidate_id", "left").filter(F.col("since").isNull() | (F.col("valid_from") > F.col("since")))
                .drop("since").unionByName(current))
    rows = write_snapshot(rows, "profile_rows")  # so that the comparison below parses no response again
    changed = F.col("found").isNull() | (F.col("found.profile") != F.col("profile"))
    changes = latest_before(rows, rows, "candidate_id", "valid_from", ["number"], strict=True).filter(changed)
    # Only changes are left: a candidate has few, however often it is fetched.
    in_time = Window.partitionBy("candidate_id").orderBy("valid_from")
    first = F.greatest(F.first("number").over(in_time), F.lit(1))
    versions = changes.select(
        "candidate_id", (first + F.row_number().over(in_time) - 1).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "profile.*").select(*VERSION_COLUMNS)
    return versions if stored is None else stored.filter(F.col("valid_to").isNotNull()).select(*VERSION_COLUMNS).unionByName(versions)
