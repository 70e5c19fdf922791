"""Batch jobs over one data folder; each returns the job's result as a lazy DataFrame.

A data folder holds the stored tables ``proj_export``, ``org_export``, ``project_docs`` and the
code lists, one Parquet table each.  Jobs that write tables (typed exports, curated table, CSV
export, XML snapshot) have writer functions in :mod:`grantscope.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import rules
from grantscope.operators import analytics, building, dimensions, merging, network, quality, reports
from grantscope.operators.partnerships import continued_consortia
from grantscope.operators.partnerships import partner_suggestions as suggested_partners
from grantscope.operators.reconciliation import differing_contributions
from grantscope.operators.relational import first_rows_per_group, levels_first_seen, levels_sorted, null_profile
from grantscope.operators.similar_names import alias_precision
from grantscope.plans import inputs, pipeline
from grantscope.schemas import LOADED_PARTICIPANT_COLUMNS, ORG_EXPORT_COLUMNS, PARTICIPANT_COLUMNS
from grantscope.session import run_folder, stored
from grantscope.sources.csv_files import render_export
from grantscope.sources.exports import participants_from_csv, projects_from_csv
from grantscope.sources.tables import read_table
from grantscope.sources.xml_documents import (
    file_manifest, organisation_rows, parse_documents, project_fields, rejected_documents,
)

# Loading and building


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.projects(spark, data_dir)


def load_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.participants(spark, data_dir)


def current_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of current projects after merging the whole export into a new one."""
    return pipeline.update_current_projects(spark, inputs.projects(spark, data_dir), run_folder(spark, "current_projects"))


def build_raw_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw(spark, data_dir)


def build_active_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.active(spark, data_dir)


def curate_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.curated(spark, data_dir)


def curate_from_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table built from the export files as downloaded; stored, with its CSV export."""
    files, cohort = inputs.export_files(spark, data_dir), inputs.cohort(spark, data_dir)
    return pipeline.curate_csv_files(files, cohort, run_folder(spark, "curate_from_csv_exports"))


def refresh_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table after a delivery of export files replaced the projects it holds."""
    tables = pipeline.ParticipationTables(spark, run_folder(spark, "refresh_participations"), inputs.cohort(spark, data_dir))
    tables.load(inputs.projects(spark, data_dir), inputs.participants(spark, data_dir))
    files = inputs.export_files(spark, data_dir)
    tables.load(projects_from_csv(files), participants_from_csv(files))
    return tables.curated.read()


def export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table as export text: decimal commas, TRUE/FALSE and NA for missing."""
    return render_export(inputs.curated(spark, data_dir))


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return building.version_history(inputs.projects(spark, data_dir))


# Cohort reports


def cohort_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_funding(inputs.curated(spark, data_dir))


def cohort_coordinators(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_coordinators(inputs.curated(spark, data_dir))


def cohort_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_participations(inputs.curated(spark, data_dir))


def proxy_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.proxy_projects(inputs.curated(spark, data_dir), rules.DEFAULT_ANCHORS)


def proxy_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.proxy_participations(inputs.curated(spark, data_dir), rules.DEFAULT_ANCHORS)


def proxy_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.proxy_funding(inputs.curated(spark, data_dir), rules.DEFAULT_ANCHORS)


def cohort_participations_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_participations_merged(inputs.curated(spark, data_dir), inputs.aliases(spark, data_dir))


def coordinators_without_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coordinators_without_singletons(inputs.curated(spark, data_dir))


def cohort_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peer_comparison(cohort_funding(spark, data_dir))


# Audits


def multi_coordinator_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_coordinator_projects(inputs.raw(spark, data_dir))


def multi_coordinator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.raw(spark, data_dir)
    return quality.rows_of_keys(raw, quality.multi_coordinator_projects(raw), ["proj_rcn"])


def multi_coordinator_fp7_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    fp7 = inputs.participants(spark, data_dir).filter(F.col("framework") == "FP7")
    return quality.multi_coordinator_projects(fp7.dropDuplicates(PARTICIPANT_COLUMNS))


def ended_coordinator_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    h2020 = inputs.h2020_participants(spark, data_dir)
    return quality.multi_coordinator_projects(h2020, extra=F.coalesce(F.col("end_of_part"), F.lit(False)))


def multi_coordinator_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_coordinator_projects(inputs.active(spark, data_dir))


def multi_coordinator_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.xml_rows(spark, data_dir)
    return quality.keys_occurring_more_than_once(rows, ["rcn"], F.col("part_is_coord") == "Y")


def null_profile_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(inputs.active(spark, data_dir))


def null_profile_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(inputs.curated(spark, data_dir))


def missing_amount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_amount_breakdown(inputs.active(spark, data_dir))


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incomplete_rows(inputs.active(spark, data_dir))


def missing_id_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_id_projects(inputs.active(spark, data_dir))


def missing_id_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_id_programmes(inputs.active(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.active(spark, data_dir).filter(F.col("part_id").isNotNull())
    return quality.category_frequencies(rows)


# Validations


def duplicate_participant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(read_table(spark, data_dir, "org_export").select(*ORG_EXPORT_COLUMNS))


def orphan_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = inputs.participants(spark, data_dir)
    return quality.unmatched_rows(parts, inputs.projects(spark, data_dir), ["framework", "proj_rcn"]).select(
        *LOADED_PARTICIPANT_COLUMNS
    )


def empty_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = inputs.projects(spark, data_dir).select("framework", "proj_rcn").distinct()
    return quality.unmatched_rows(keys, inputs.participants(spark, data_dir), ["framework", "proj_rcn"])


def rcn_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rcn_collisions(inputs.projects(spark, data_dir))


def invalid_project_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_dates(inputs.current_projects(spark, data_dir))


def contribution_over_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = building.current_participants(inputs.participants(spark, data_dir))
    return quality.contribution_over_budget(inputs.current_projects(spark, data_dir), cleaned)


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_parse_failures(
        read_table(spark, data_dir, "proj_export"), read_table(spark, data_dir, "org_export")
    )


# Entity merge


def alias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.alias_summary(inputs.h2020_participants(spark, data_dir), inputs.aliases(spark, data_dir))


def merge_entities_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.merge_overlay(inputs.h2020_participants(spark, data_dir), inputs.aliases(spark, data_dir))


def merge_entities_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.merge_lossless(inputs.h2020_participants(spark, data_dir), inputs.aliases(spark, data_dir))


# Code lists and levels


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.country_dimension(read_table(spark, data_dir, "country_codes"))


def activity_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.code_title_dimension(read_table(spark, data_dir, "activity_types"))


def funding_scheme_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.code_title_dimension(read_table(spark, data_dir, "funding_schemes"))


def programme_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.programme_dimension(read_table(spark, data_dir, "programmes"))


def labelled_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.add_labels(
        inputs.curated(spark, data_dir),
        activity_type_dimension(spark, data_dir),
        country_dimension(spark, data_dir),
        funding_scheme_dimension(spark, data_dir),
    )


def status_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels_sorted(inputs.curated(spark, data_dir), "status")


def country_levels_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = organisation_rows(inputs.parsed_documents(spark, data_dir), with_position=True)
    return levels_first_seen(rows, "part_country", ["source", "handle", "org_pos"])


# Analyses


def organisation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.organisation_rates(inputs.raw(spark, data_dir))


def growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.growth_by_country(inputs.curated(spark, data_dir))


def coordinator_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coordinator_share_by_country(inputs.curated(spark, data_dir))


def university_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.university_growth(inputs.curated(spark, data_dir))


def country_core_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_core_universities(inputs.curated(spark, data_dir))


def programme_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.programme_participations(inputs.curated(spark, data_dir))


def funding_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.funding_by_country(inputs.curated(spark, data_dir))


def top_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_organisations(inputs.curated(spark, data_dir), 20)


def coordinator_top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coordinator_top_earner(inputs.curated(spark, data_dir))


def approx_distinct_orgs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_orgs_by_country(inputs.curated(spark, data_dir))


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_contribution_quantiles(inputs.curated(spark, data_dir))


def programme_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    successors = read_table(spark, data_dir, "programme_successors")
    return analytics.programme_growth(inputs.curated(spark, data_dir), successors)


def comparable_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.comparable_rows(inputs.curated(spark, data_dir))


def country_success_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_success(inputs.curated(spark, data_dir))


def annual_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.annual_funding(inputs.curated(spark, data_dir))


def organisation_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dimension table of organisations."""
    found = dimensions.organisation_dimension(inputs.participants(spark, data_dir), inputs.aliases(spark, data_dir))
    return stored(found, "organisation-dimension")


def cohort_network_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.member_networks(inputs.curated(spark, data_dir))


# Collaboration network


def collaboration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.collaboration_edges(inputs.curated(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.connected_components(inputs.curated(spark, data_dir))


def collaboration_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.weighted_pagerank(inputs.curated(spark, data_dir))


def consortium_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """FP7 consortia that carry on in H2020."""
    pairs = continued_consortia(inputs.curated(spark, data_dir))
    return pairs.withColumnsRenamed({"before_rcn": "fp7_rcn", "after_rcn": "h2020_rcn"})


def partner_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggested_partners(stored(inputs.curated(spark, data_dir), "curated"))


# XML documents


def xml_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_manifest(inputs.documents(spark, data_dir))


def xml_rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_documents(inputs.parsed_documents(spark, data_dir))


def xml_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_fields(inputs.parsed_documents(spark, data_dir))


def first_n_files(spark: SparkSession, data_dir: str, n: int = rules.DEFAULT_FIRST_FILES) -> DataFrame:
    """The import run on the first ``n`` files of each source by file name."""
    docs = inputs.documents(spark, data_dir)
    names = first_rows_per_group(docs.select("source", "file_name"), "source", "file_name", n)
    chosen = docs.join(names, ["source", "file_name"], "left_semi")
    return organisation_rows(parse_documents(chosen))


def find_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.find_organisations(inputs.xml_rows(spark, data_dir), rules.DEFAULT_ORG_PATTERN)


def organisation_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organisation_participations(inputs.xml_rows(spark, data_dir), rules.DEFAULT_XML_ORG)


def consortium_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consortium_rows(inputs.xml_rows(spark, data_dir), rules.DEFAULT_XML_ORG)


def unfunded_coordinator_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unfunded_coordinator_projects(inputs.xml_rows(spark, data_dir))


def amounts_beside_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amounts_beside_missing(inputs.xml_rows(spark, data_dir))


def terminated_partner_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.terminated_partner_amounts(inputs.xml_rows(spark, data_dir))


def import_project_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every document, save the rows as a snapshot and return the reloaded snapshot."""
    return pipeline.import_xml_snapshot(spark, data_dir, run_folder(spark, "import_project_xml"))["rows"]


def xml_export_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return differing_contributions(inputs.xml_rows(spark, data_dir), inputs.participants(spark, data_dir))


# Matching organisations


def alias_candidate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias pairs proposed from names in the register, judged by the ids checked by hand."""
    return alias_precision(read_table(spark, data_dir, "org_register"), read_table(spark, data_dir, "known_aliases"))


def activity_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    from grantscope.operators.matching import fill_activity_types

    return fill_activity_types(inputs.participants(spark, data_dir))


def organisation_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from grantscope.operators.matching import alias_candidates

    return alias_candidates(inputs.participants(spark, data_dir), inputs.aliases(spark, data_dir))


def xml_csv_org_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    from grantscope.operators.matching import org_crosswalk

    return org_crosswalk(inputs.xml_rows(spark, data_dir), inputs.participants(spark, data_dir))
