"""Ingest CSV exports from partner restaurants' systems using manually approved column mappings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from bistrolake.functions.dates import at_time
from bistrolake.functions.delimited import (
    parse_csv_records,
    empty_as_null,
    sniff_delimiter,
)
from bistrolake.functions.parsing import (
    decimal_number,
    iso_date,
    parse_slash_date,
    time_of_day,
    whole_number,
    yes_or_no,
)
from bistrolake.functions.text import (
    regexp_extract_or_null,
    typed_literal,
    snake_case,
    strip,
)
from bistrolake.operators.ordered import first_per_key
from bistrolake.operators.reshape import create_literal_df
from bistrolake.operators.skew import ensure_min_partitions
from bistrolake.sources.partner_entities import ENTITIES, Entity
from bistrolake.storage.scratch import materialize

_OUTCOME = """CASE
    WHEN proposal IS NULL THEN 'no_proposal'
    WHEN proposal.entity IS NULL THEN 'unrecognized'
    WHEN proposal.approved IS NOT TRUE THEN 'unapproved'
    WHEN header IS NULL THEN 'unreadable'
    ELSE 'loaded' END"""


def _normalize_name(name: Column) -> Column:
    return lower(strip(name))


def _with_records(files: DataFrame) -> DataFrame:
    delimited = ensure_min_partitions(files).withColumn(
        "delimiter", sniff_delimiter("body")
    )
    return delimited.withColumn(
        "records", parse_csv_records("body", col("delimiter"))
    ).drop("body")


def ingest_partner_files(text_files: DataFrame) -> DataFrame:
    """Return one row per partner file with its ``outcome`` and, if loaded, its records and detected header row.

    The proposed header row is often off by one, so the adjacent rows are also checked and the row matching the most
    mapped column names is selected. Unapproved files are never parsed.
    """
    proposed = col("proposal.header_row").cast("bigint")

    def score_header_row(row: Column, rank: Column) -> Column:
        names = transform(get("records", row.cast("int")), _normalize_name)
        match_count = size(array_intersect(names, "source_names"))
        return struct(
            match_count.alias("matched"),
            (-rank).alias("preference"),
            row.cast("int").alias("row"),
        )

    candidates = F.filter(
        array(proposed, proposed - 1, proposed + 1),
        lambda row: (row >= 0) & (row < size("records")),
    )
    source_names = expr(
        "array_compact(coalesce(proposal.renames.source_name, array()))"
    )
    partner_files = text_files.filter("kind = 'partner'").withColumn(
        "body",
        expr("IF(proposal.entity IS NOT NULL AND proposal.approved, body, NULL)"),
    )
    return materialize(
        _with_records(partner_files)
        .withColumn("source_names", transform(source_names, _normalize_name))
        .withColumn("header", array_max(transform(candidates, score_header_row)))
        .selectExpr(
            "file_id",
            "venue_id",
            f"{_OUTCOME} AS outcome",
            "IF(header IS NOT NULL, delimiter, NULL) AS delimiter",
            "header.row AS header_row",
            "header.matched AS matched_names",
            "CAST(size(records) - header.row - 1 AS bigint) AS data_rows",
            "file_name",
            "proposal",
            "records",
        )
    )


def _extract_date_text(field: Column) -> Column:
    return regexp_extract_or_null(strip(field), r"\A([^ T]*)")


def _day_first_margin(position: Column, data_type: str = "date") -> Column:
    """Return the count of values in a file's column that parse as day-first dates minus the month-first count."""

    def score_record(record: Column) -> Column:
        text = (strip if data_type == "date" else _extract_date_text)(
            get(record, position)
        )
        return parse_slash_date(text, True).isNotNull().cast("int") - parse_slash_date(
            text, False
        ).isNotNull().cast("int")

    rows = F.slice("records", col("header_row") + 2, size("records"))
    return when(
        position >= 0, aggregate(rows, lit(0), lambda acc, row: acc + score_record(row))
    ).otherwise(0)


def _date(text: Column, day_first: Column) -> Column:
    return coalesce(
        iso_date(text),
        when(day_first, parse_slash_date(text, True)).otherwise(
            parse_slash_date(text, False)
        ),
    )


def _parse_timestamp(date: Column, time: Column) -> Column:
    return at_time(date, time_of_day(coalesce(strip(time), lit("00:00"))))


def _cast_field(name: str, data_type: str) -> Column:
    field = col(name)
    if data_type == "date":
        return _date(strip(field), col(f"{name}_day_first"))
    if data_type == "timestamp":
        return _parse_timestamp(
            _date(_extract_date_text(field), col(f"{name}_day_first")),
            regexp_extract_or_null(strip(field), r"[ T](.*)"),
        )
    if data_type == "minute":
        return at_time(
            iso_date(strip(field), r" \d{2}:\d{2}"),
            time_of_day(substring_index(strip(field), " ", -1)),
        )
    if data_type == "boolean":
        return yes_or_no(field)
    return {"bigint": whole_number, "double": decimal_number}[data_type](strip(field))


def map_entity_records(
    files: DataFrame, entity_name: str, entities: Mapping[str, Entity] = ENTITIES
) -> DataFrame:
    """Map the data records of an entity's loaded files to that entity's schema.

    Missing columns are null. Unparseable values are also null and are counted in ``invalid_values``. The order of
    slash-separated dates (day-first or month-first) is inferred once per file and column. Unmapped columns are kept
    in ``extras`` as (header, field) pairs.
    """
    entity = entities[entity_name]
    columns = entity.columns
    positions = {name: col("positions")[index] for index, name in enumerate(columns)}

    def find_source_position(target_name: Column) -> Column:
        renames = F.filter(
            "proposal.renames", lambda rename: rename["target_name"] == target_name
        )
        source_names = transform(renames["source_name"], _normalize_name)
        header_matches = transform(
            "headers",
            lambda header: array_contains(source_names, _normalize_name(header)),
        )
        return array_position(header_matches, True).cast("int") - 1

    tie_break = when(col("proposal.day_first").eqNullSafe(False), -0.5).otherwise(0.5)
    day_first_flags = {
        f"{name}_day_first": _day_first_margin(positions[name], data_type) + tie_break
        > 0
        for name, data_type in columns.items()
        if data_type in ("date", "timestamp")
    }
    extras_sql = """array_compact(transform(headers, (header, index) -> IF(array_contains(positions, index), NULL,
        named_struct('header', header, 'field', coalesce(get(fields, index), '')))))"""
    # Files usually have separate date and time columns; combine them unless the timestamp is mapped directly.
    timestamp_cols = {
        f"{prefix}_datetime": when(
            positions[f"{prefix}_datetime"] >= 0, col(f"{prefix}_datetime")
        ).otherwise(_parse_timestamp(col(f"{prefix}_date"), col(f"{prefix}_time")))
        for prefix in (
            name.removesuffix("_datetime")
            for name in columns
            if name.endswith("_datetime")
        )
    }
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    return (
        files.filter(
            (col("outcome") == "loaded") & (col("proposal.entity") == entity_name)
        )
        .withColumn("headers", get("records", "header_row"))
        .withColumn(
            "positions",
            transform(
                typed_literal(list(columns), "array<string>"), find_source_position
            ),
        )
        .withColumns(day_first_flags)
        .selectExpr(
            "* EXCEPT (records, proposal)", "posexplode(records) AS (record_no, fields)"
        )
        .filter("record_no > header_row")
        .withColumns(
            {name: empty_as_null(get("fields", positions[name])) for name in columns}
        )
        .withColumn("given_values", expr(non_null_count_sql))
        .withColumns(
            {
                name: _cast_field(name, data_type)
                for name, data_type in columns.items()
                if data_type != "string"
            }
        )
        .withColumn("invalid_values", expr(f"given_values - ({non_null_count_sql})"))
        .withColumns(timestamp_cols)
        .selectExpr(
            "file_id",
            "record_no",
            "venue_id",
            "file_name AS source_file",
            *columns,
            f"{' AND '.join(f'{name} IS NOT NULL' for name in entity.required) or 'true'} AS is_complete",
            "invalid_values",
            f"{extras_sql} AS extras",
        )
    )


def _build_header_lookup(partner_files: DataFrame) -> DataFrame:
    """Map each normalized header, per entity, to its most often approved target or else the column of the same name."""
    approved_mappings = (
        partner_files.filter(
            col("proposal.approved") & col("proposal.entity").isin(*ENTITIES)
        )
        .select("proposal.entity", inline("proposal.renames"))
        .groupBy("entity", "source_name", "target_name")
        .agg(count("*").alias("approvals"))
    )
    identity_mappings = create_literal_df(
        partner_files.sparkSession,
        [
            {
                "entity": name,
                "source_name": column,
                "target_name": column,
                "approvals": 0,
            }
            for name, entity in ENTITIES.items()
            for column in entity.columns
        ],
        "entity string, source_name string, target_name string, approvals bigint",
    )
    counts = (
        approved_mappings.unionByName(identity_mappings)
        .withColumn("header_key", snake_case("source_name"))
        .filter("header_key <> '' AND target_name IS NOT NULL")
        .groupBy("header_key", "entity", "target_name")
        .agg(F.sum("approvals").alias("approvals"))
    )
    return first_per_key(
        counts, ["header_key", "entity"], [desc("approvals"), "target_name"]
    ).drop("approvals")


def propose_mappings(text_files: DataFrame) -> DataFrame:
    """Suggest a column mapping for each partner file without one, based on previously approved mappings.

    Every record is a candidate header row for every entity. The candidate with the highest coverage of its entity's
    required columns is selected if that coverage exceeds 50%; otherwise the entity is null.
    """
    partner_files = text_files.filter("kind = 'partner'")
    unmapped_files = materialize(
        _with_records(partner_files.filter("proposal IS NULL").drop("proposal", "kind"))
    )
    cells = (
        unmapped_files.select(
            "file_id", posexplode("records").alias("header_row", "fields")
        )
        .select(
            "file_id",
            "header_row",
            posexplode("fields").alias("position", "source_name"),
        )
        .withColumn("header_key", snake_case("source_name"))
    )
    candidate_keys = ["file_id", "header_row", "entity"]
    required = typed_literal(
        {name: entity.required for name, entity in ENTITIES.items()},
        "map<string,array<string>>",
    )
    scored = (
        cells.join(materialize(_build_header_lookup(partner_files)), "header_key")
        .groupBy(*candidate_keys, "target_name")
        .agg(F.min(struct("position", "source_name", "target_name")).alias("rename"))
        .groupBy(*candidate_keys)
        .agg(sort_array(collect_list("rename")).alias("renames"))
        .withColumn("required", required[col("entity")])
        .withColumn("missing_required", array_except("required", "renames.target_name"))
        .withColumn("coverage", 1 - size("missing_required") / size("required"))
        .filter("coverage > 0.5")
    )
    best = first_per_key(
        scored,
        ["file_id"],
        [desc("coverage"), size("renames").desc(), "header_row", "entity"],
    )
    date_targets = {
        name
        for entity in ENTITIES.values()
        for name, dtype in entity.columns.items()
        if dtype == "date"
    }
    first_date = get(
        F.filter(
            "renames", lambda rename: rename["target_name"].isin(*sorted(date_targets))
        ),
        0,
    )
    return (
        unmapped_files.join(
            best.withColumn("date_position", first_date["position"]), "file_id", "left"
        )
        .withColumn(
            "day_first",
            when(isnotnull("entity"), _day_first_margin(col("date_position")) >= 0),
        )
        .selectExpr(
            "file_id",
            "venue_id",
            "file_name",
            "delimiter",
            "entity",
            "false AS approved",
            "header_row",
            "day_first",
            "renames.source_name AS source_names",
            "renames.target_name AS target_names",
            "missing_required",
        )
    )
