"""Build the normalised catalogue from the full dumps, the cohort, or the cohort's saved extracts.

Jobs that ingest gzip TSV files read them from ``dump_dir``, including any additional title dumps
found there. If ``dump_dir`` is omitted, they first stage the tables from ``data_dir`` in that format.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_comma_list
from reelforge.operators.columns import (
    harmonise_columns,
    union_all,
    union_with_schema_evolution,
)
from reelforge.operators.documents import to_json_records
from reelforge.operators.joins import join_through_bridge, restrict_to_keys
from reelforge.operators.profiling import (
    materialise_and_detect_integers,
    cast_integral_columns,
    cast_to_integers,
)
from reelforge.plans.catalogue.cohort import (
    filter_dumps_to_cohort,
    known_for,
    select_cohort,
    build_person_title_bridge,
    get_title_key_columns,
)
from reelforge.session import map_concurrently, run_concurrently
from reelforge.sources.delimited import (
    load_extracts,
    read_dump,
    save_extracts,
    write_dump,
)
from reelforge.sources.folders import list_names
from reelforge.sources.json_files import (
    publish_json_lines,
    read_json_array,
    write_json_array,
)
from reelforge.sources.scratch import (
    new_scratch_path,
    materialise,
    materialise_if_large,
    resolve_output_folder,
)
from reelforge.sources.stores import load_store, replace_store
from reelforge.sources.tables import DUMP_COLUMNS, DUMPS, SCHEMAS, Tables, read_table
from reelforge.sources.versions import get_latest_version

VIEW = "person_titles"
VIEW_COLUMNS = (
    "nconst tconst primary_name birth_year death_year primary_profession title_type primary_title start_year genres"
).split()
KEY_NAMES = {"title_id": "tconst"}
WANTED_FILE = "wanted.json"
_TITLE_DUMP = re.compile(r"title\.([a-z]+)\.tsv\.gz")


def dump_file_name(table: str) -> str:
    """Return the published file name of a dump, such as ``title.akas.tsv.gz``."""
    return f"{table.replace('_', '.')}.tsv.gz"


def _scan_dump(
    spark: SparkSession, data_dir: str, dump_dir: str | None, table: str
) -> DataFrame:
    path = f"{dump_dir or new_scratch_path(spark)}/{dump_file_name(table)}"
    if dump_dir is None:
        write_dump(read_table(spark, data_dir, table), path)
    return read_dump(spark, path, DUMP_COLUMNS.get(table))


def open_dump(
    spark: SparkSession, data_dir: str, dump_dir: str | None, table: str
) -> DataFrame:
    """Read a dump as string columns. Gzip isn't splittable, so large files are materialised to decode them only once."""
    return materialise_if_large(_scan_dump(spark, data_dir, dump_dir, table))


def _load_dumps(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str | None,
    reader: Callable[..., DataFrame] = open_dump,
) -> dict[str, DataFrame]:
    def load_dump(table: str) -> DataFrame:
        return harmonise_columns(reader(spark, data_dir, dump_dir, table), KEY_NAMES)

    title_dump_matches = filter(
        None,
        map(_TITLE_DUMP.fullmatch, list_names(spark, dump_dir) if dump_dir else ()),
    )
    return map_concurrently(
        spark,
        load_dump,
        sorted({*DUMPS, *(f"title_{match[1]}" for match in title_dump_matches)}),
    )


def _read_wanted(spark: SparkSession, data_dir: str, dump_dir: str | None) -> DataFrame:
    path = f"{dump_dir or new_scratch_path(spark)}/{WANTED_FILE}"
    if dump_dir is None:
        write_json_array(read_table(spark, data_dir, "wanted"), path)
    return read_json_array(spark, path, SCHEMAS["wanted"])


def read_dump_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = DUMPS
) -> dict[str, DataFrame]:
    """Read the dump tables from ``data_dir``, standardising the title key column name to ``tconst``."""
    return {
        table: harmonise_columns(read_table(spark, data_dir, table), KEY_NAMES)
        for table in tables
    }


def normalise_catalogue(dumps: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the people table (without title lists), bridge table, title tables and person-title view."""
    people_df = materialise_if_large(
        dumps["name_basics"].drop("known_for_titles").distinct()
    )
    bridge_df = materialise_if_large(build_person_title_bridge(dumps["name_basics"]))
    view_df = join_through_bridge(
        bridge_df, (dumps["title_basics"], "tconst"), (people_df, "nconst")
    )
    title_tables = {table: dumps[table] for table in get_title_key_columns(dumps)}
    return {
        "people": people_df,
        "bridge": bridge_df,
        **title_tables,
        VIEW: view_df.select(*VIEW_COLUMNS),
    }


def write_catalogue(
    spark: SparkSession,
    dumps: Mapping[str, DataFrame],
    catalogue_dir: str,
    integral_cols_by_dump: Mapping[str, list[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write the normalised tables with integral columns cast to integers. The view keeps the original strings.

    Detecting those columns takes one pass over each table, unless ``integral_cols_by_dump`` is provided.
    """
    tables = normalise_catalogue(dumps)

    def cast_table(name: str) -> DataFrame:
        if name in (VIEW, "bridge"):
            return tables[name]
        if integral_cols_by_dump is None:
            return cast_integral_columns(tables[name])
        integral_cols = integral_cols_by_dump[
            "name_basics" if name == "people" else name
        ]
        return cast_to_integers(
            tables[name],
            [column for column in tables[name].columns if column in integral_cols],
        )

    return map_concurrently(
        spark,
        lambda name: replace_store(cast_table(name), f"{catalogue_dir}/{name}"),
        tables,
    )


def cohort_person_titles(
    spark: SparkSession, data_dir: str, exact_keys: bool = False
) -> DataFrame:
    """Return the person-title view for people who match the wanted list by name or title, without publishing it."""
    tables = Tables(spark, data_dir)
    cohort_df = materialise_if_large(
        select_cohort(tables["name_basics"], tables["wanted"], exact_keys)
    )
    return normalise_catalogue(
        {"name_basics": cohort_df, "title_basics": tables["title_basics"]}
    )[VIEW]


def catalogue_load_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Normalise the full dumps into ``catalogue/`` and return the person-title view."""
    raw_dumps = _load_dumps(spark, data_dir, dump_dir, _scan_dump)
    profiled_dumps = map_concurrently(
        spark,
        lambda table: materialise_and_detect_integers(raw_dumps[table]),
        raw_dumps,
    )
    dumps = {table: df for table, (df, _) in profiled_dumps.items()}
    integral_cols_by_dump = {
        table: columns for table, (_, columns) in profiled_dumps.items()
    }
    return write_catalogue(
        spark,
        dumps,
        f"{resolve_output_folder(spark, out_dir)}/catalogue",
        integral_cols_by_dump,
    )[VIEW]


def catalogue_rebuild_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
    exact_keys: bool = False,
) -> DataFrame:
    """Filter the dumps to the cohort, overwrite ``cohort_extracts/`` and return the cohort's person-title view."""
    dumps, wanted_df = run_concurrently(
        spark,
        lambda: _load_dumps(spark, data_dir, dump_dir),
        lambda: _read_wanted(spark, data_dir, dump_dir),
    )
    cohort_dumps = filter_dumps_to_cohort(dumps, wanted_df, exact_keys)
    extracts = save_extracts(
        spark, cohort_dumps, f"{resolve_output_folder(spark, out_dir)}/cohort_extracts"
    )
    return normalise_catalogue(extracts)[VIEW]


def _read_converted_dump(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a dump written by ``convert_dumps`` back as string columns, including its rejected rows."""
    accepted_df, rejected_df = (
        load_store(spark, f"{table_dir}/{subdir}")
        for subdir in ("accepted", "rejected")
    )
    return harmonise_columns(
        union_with_schema_evolution(accepted_df, rejected_df.drop("outcome")), KEY_NAMES
    )


def get_or_create_cohort_extracts(
    spark: SparkSession, data_dir: str, out_dir: str, dump_dir: str | None = None
) -> dict[str, DataFrame]:
    """Return the cohort's saved extracts, creating them if none exist.

    New extracts are built from the first available source: ``converted/`` (if it contains every
    dump), the files in ``dump_dir``, or the tables in ``data_dir``.
    """
    path = f"{out_dir}/cohort_extracts"
    if existing_extracts := load_extracts(spark, path):
        return existing_extracts
    if all(
        get_latest_version(spark, f"{out_dir}/converted/{table}/counts")
        for table in DUMPS
    ):
        dumps = {
            table: _read_converted_dump(spark, f"{out_dir}/converted/{table}")
            for table in DUMPS
        }
    else:
        dumps = (
            _load_dumps(spark, data_dir, dump_dir)
            if dump_dir
            else read_dump_tables(spark, data_dir)
        )
    wanted_df = (
        _read_wanted(spark, data_dir, dump_dir)
        if dump_dir
        else read_table(spark, data_dir, "wanted")
    )
    return save_extracts(spark, filter_dumps_to_cohort(dumps, wanted_df), path)


def _build_load_report(name: str, extract_df: DataFrame) -> DataFrame:
    null_count_sql = " + ".join(
        f"count_if({column} IS NULL)" for column in extract_df.columns
    )
    char_count_sql = " + ".join(
        f"coalesce(sum(length({column})), 0)" for column in extract_df.columns
    )
    return extract_df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"{null_count_sql} AS n_null_cells",
        f"{char_count_sql} AS n_chars",
    )


def catalogue_reload_subset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``cohort_catalogue/`` from only the saved extracts and return load statistics for each extract."""
    out_dir = resolve_output_folder(spark, out_dir)
    extracts = get_or_create_cohort_extracts(spark, data_dir, out_dir)
    write_catalogue(spark, extracts, f"{out_dir}/cohort_catalogue")
    return union_all(
        _build_load_report(name, extract_df) for name, extract_df in extracts.items()
    )


def restrict_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the aliases of known-for titles to ``alias_extract/`` and read them back."""
    dumps = read_dump_tables(spark, data_dir, ("name_basics", "title_akas"))
    title_keys_df = dumps["name_basics"].select(
        F.explode(split_comma_list("known_for_titles"))
    )
    filtered_dumps = restrict_to_keys(dumps, title_keys_df, {"title_akas": "tconst"})
    return save_extracts(
        spark, filtered_dumps, f"{resolve_output_folder(spark, out_dir)}/alias_extract"
    )["title_akas"]


def export_people_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one nested record per person, with their known-for titles, to ``people_json/``."""
    names_df = read_table(spark, data_dir, "name_basics")
    titles_df = known_for(
        names_df,
        read_table(spark, data_dir, "title_basics"),
        "title_type",
        "primary_title",
    )
    title_structs_df = titles_df.select(
        "nconst", F.struct("tconst", "title_type", "primary_title").alias("title")
    )
    people_df = (
        names_df.select("nconst", "primary_name")
        .unionByName(title_structs_df, allowMissingColumns=True)
        .groupBy("nconst")
        .agg(
            F.min("primary_name").alias("primary_name"),
            F.sort_array(F.collect_list("title")).alias("titles"),
        )
    )
    records_df = to_json_records(materialise(people_df), people_df.columns)
    publish_json_lines(
        records_df,
        "record_json",
        f"{resolve_output_folder(spark, out_dir)}/people_json",
    )
    return records_df
