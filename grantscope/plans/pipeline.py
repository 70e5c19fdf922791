"""Jobs that write tables: typed exports, participation tables, the CSV export, XML snapshots.

Run from the command line::

    python -m grantscope.plans.pipeline DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators.building import build_active, curate, current_project_versions
from grantscope.operators.relational import union_tagged
from grantscope.plans import inputs
from grantscope.schemas import XML_ROW_COLUMNS
from grantscope.session import stored
from grantscope.sources.csv_files import render_export, write_semicolon_csv
from grantscope.sources.exports import participants_from_csv, projects_from_csv
from grantscope.sources.snapshots import save_snapshot
from grantscope.sources.versioned_table import VersionedTable
from grantscope.sources.xml_documents import organisation_rows, parse_documents, read_xml_folder, rejected_documents


def import_documents(docs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse ``docs(file_name, source, body)``, save rows (by source) and rejects, and reload both.

    The parsed documents are saved first, so rows and rejects come from one parse.
    """
    parsed = save_snapshot(parse_documents(docs).drop("body"), f"{out_dir}/parsed")
    return {
        "rows": save_snapshot(organisation_rows(parsed), f"{out_dir}/xml_rows", ["source"]),
        "rejects": save_snapshot(rejected_documents(parsed), f"{out_dir}/xml_rejects"),
    }


def import_xml_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Import the stored documents of ``data_dir``."""
    return import_documents(inputs.documents(spark, data_dir), out_dir)


def import_xml_folders(spark: SparkSession, folders: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Import folders of XML files, each saved as a snapshot of its own, and append the reloaded snapshots.

    ``folders`` maps each source tag to its folder.  A file that is not well-formed goes to the
    folder's rejects and gives no rows; a folder without rows still has its snapshot.
    """
    imported = {
        source: import_documents(read_xml_folder(spark, path, source), f"{out_dir}/{source}")
        for source, path in folders.items()
    }
    return {
        name: union_tagged({source: tables[name].drop("source") for source, tables in imported.items()}).select(columns)
        for name, columns in (("rows", XML_ROW_COLUMNS), ("rejects", ["file_name", "source"]))
    }


def curate_csv_files(files: DataFrame, cohort: DataFrame, out_dir: str) -> DataFrame:
    """Build the curated table from whole export files, store it with its CSV export, and return it.

    ``files(framework, kind, body)`` holds one file per row, as :func:`read_csv_texts` reads them
    from folders; ``kind`` is ``projects`` or ``organizations``.
    """
    active = build_active(projects_from_csv(files), participants_from_csv(files))
    curated = save_snapshot(curate(active, cohort), f"{out_dir}/curated")
    write_semicolon_csv(render_export(curated), f"{out_dir}/curated_csv")
    return curated


def update_current_projects(spark: SparkSession, projects: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of project versions into the stored table of current projects, and return it.

    The newest version of each project stays.  Batches may come in any order and more than once.
    """
    table = VersionedTable(spark, table_dir, projects.schema, ["proj_rcn"])
    table.change(projects, lambda stored: current_project_versions(stored.unionByName(projects)))
    return table.read()


class ParticipationTables:
    """The stored project, participant and curated tables, kept up to date by deliveries of files."""

    KEY = ["framework", "proj_rcn"]

    def __init__(self, spark: SparkSession, root: str, cohort: DataFrame):
        self.cohort = cohort
        empty = spark.createDataFrame([], "framework string, kind string, body string")
        self.no_projects, self.no_participants = projects_from_csv(empty), participants_from_csv(empty)
        curated = curate(build_active(self.no_projects, self.no_participants), cohort)
        self.projects, self.participants, self.curated = (
            VersionedTable(spark, f"{root}/{name}", df.schema, self.KEY)
            for name, df in [("projects", self.no_projects), ("participants", self.no_participants), ("curated", curated)]
        )

    def load(self, projects: DataFrame, participants: DataFrame) -> None:
        """Replace every project that has a row in ``projects``, with all its participants.

        Participants of other projects are not loaded, and other stored projects stay.  A project's
        curated rows depend on its own rows only, so only theirs are built anew.  Loading again what
        is stored changes nothing; so a load that stopped between two tables is simply repeated.
        """
        keys = stored(projects.select(*self.KEY).distinct(), "delivered-projects")
        participants = participants.join(keys, self.KEY, "left_semi")
        self.projects.replace(keys, projects)
        self.participants.replace(keys, participants)
        self.curated.replace(keys, curate(build_active(projects, participants), self.cohort))


def write_participation_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write typed exports, raw, active and curated tables and the curated CSV export."""
    paths, saved = {}, {}
    tables = {
        "projects": inputs.projects(spark, data_dir),
        "participants": inputs.participants(spark, data_dir),
        "raw": inputs.raw(spark, data_dir),
        "active": inputs.active(spark, data_dir),
    }
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        saved[name] = save_snapshot(df, paths[name], ["framework"])
    paths["current_projects"] = f"{out_dir}/current_projects"
    update_current_projects(spark, saved["projects"], paths["current_projects"])
    paths["curated"] = f"{out_dir}/curated"
    curated = save_snapshot(curate(saved["active"], inputs.cohort(spark, data_dir)), paths["curated"], ["framework"])
    paths["curated_csv"] = f"{out_dir}/curated_csv"
    write_semicolon_csv(render_export(curated), paths["curated_csv"])
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("grantscope-pipeline").getOrCreate()
    for name, path in write_participation_tables(spark, args.data_dir, args.out_dir).items():
        print(name, path)
    import_xml_snapshot(spark, args.data_dir, f"{args.out_dir}/xml")


if __name__ == "__main__":
    main()
