"""Registry of jobs by name, used by the CLI and schedulers."""

from reelforge.plans.catalogue.audits import (
    approx_column_cardinality,
    approx_hot_keys,
    audit_dangling_keys,
    audit_repeated_people,
)
from reelforge.plans.catalogue.build import (
    catalogue_load_full,
    catalogue_rebuild_subset,
    catalogue_reload_subset,
    cohort_person_titles,
    export_people_json,
    restrict_aliases,
)
from reelforge.plans.catalogue.cohort import person_title_bridge, select_cohort_by_token
from reelforge.plans.catalogue.conversion import convert_dumps, narrow_integer_columns
from reelforge.plans.catalogue.datasets import discover_datasets
from reelforge.plans.catalogue.sampling import sample_catalogue
from reelforge.plans.catalogue.titles import localised_titles, series_season_rollup
from reelforge.plans.enrichment.backlog import (
    enrichment_coverage,
    pending_keys,
    plan_refresh,
    prioritise_backlog,
    schedule_backlog,
)
from reelforge.plans.enrichment.file_runs import refresh_across_runs
from reelforge.plans.enrichment.migration import migrate_saved_stores
from reelforge.plans.enrichment.recheck import recheck_not_found
from reelforge.plans.enrichment.refresh import refresh_all_sources
from reelforge.plans.enrichment.saved import profile_store_columns
from reelforge.plans.enrichment.stores import (
    enrich_box_office,
    enrich_details,
    enrich_ratings,
    enrich_search,
    merge_box_office_store,
    merge_details_store,
    merge_ratings_store,
    merge_search_store,
)
from reelforge.plans.exports.matching import (
    ambiguous_title_names,
    fuzzy_title_match,
    match_export_by_alias,
    match_titles_by_name,
)
from reelforge.plans.exports.snapshots import (
    diff_export_snapshots,
    expected_export_files,
    export_title_history,
    load_latest_export,
)
from reelforge.plans.media.drive import duplicate_remote_items, resolve_remote_paths
from reelforge.plans.media.gaps import cohort_library_gaps
from reelforge.plans.media.sync import (
    apply_media_sync,
    lookup_remote_folders,
    match_media_to_titles,
    plan_media_sync,
)
from reelforge.plans.models.estimates import (
    impute_domestic_gross,
    predict_genre_from_plot,
    predict_title_rating,
)
from reelforge.plans.models.recommendations import recommend_wanted_titles
from reelforge.plans.models.title_links import learn_title_links
from reelforge.plans.network.partners import frequent_collaborators, related_titles
from reelforge.plans.network.reach import (
    catalogue_components,
    expand_cohort_hops,
    title_centrality,
)
from reelforge.plans.recipes.records import ingredient_usage, recipes_to_json
from reelforge.plans.reports.films import best_search_offer, film_master_table
from reelforge.plans.reports.grosses import (
    distributor_market_share,
    person_box_office,
    reconcile_domestic_gross,
    top_films_by_genre_decade,
)
from reelforge.plans.reports.layouts import box_office_wide, profile_enriched_columns
from reelforge.plans.responses.linking import resolve_cast_names, title_id_crosswalk
from reelforge.plans.responses.log import (
    classify_responses,
    compact_response_log,
    fetch_run_summary,
)
from reelforge.plans.responses.pages import (
    audit_redirects,
    extract_page_facts,
    extract_page_links,
    extract_page_tables,
    extract_release_totals,
)
from reelforge.plans.responses.payloads import (
    discover_payload_schema,
    flatten_details_payloads,
)
from reelforge.plans.responses.ratings import (
    approx_gross_quantiles,
    explode_ratings,
    outlet_agreement,
    upsert_latest_ratings,
)
from reelforge.streaming.enrichment import (
    stream_enrich_box_office,
    stream_enrich_details,
    stream_enrich_ratings,
    stream_enrich_search,
)
from reelforge.streaming.exports import stream_export_upsert
from reelforge.streaming.monitoring import stream_fetch_health, stream_key_ledger

JOBS = {
    job.__name__: job
    for job in (
        audit_dangling_keys,
        audit_repeated_people,
        approx_column_cardinality,
        approx_hot_keys,
        cohort_person_titles,
        catalogue_load_full,
        catalogue_rebuild_subset,
        catalogue_reload_subset,
        restrict_aliases,
        export_people_json,
        person_title_bridge,
        select_cohort_by_token,
        convert_dumps,
        narrow_integer_columns,
        discover_datasets,
        sample_catalogue,
        series_season_rollup,
        localised_titles,
        pending_keys,
        plan_refresh,
        prioritise_backlog,
        schedule_backlog,
        enrichment_coverage,
        refresh_all_sources,
        refresh_across_runs,
        recheck_not_found,
        migrate_saved_stores,
        profile_store_columns,
        enrich_ratings,
        enrich_details,
        enrich_search,
        enrich_box_office,
        merge_ratings_store,
        merge_details_store,
        merge_search_store,
        merge_box_office_store,
        match_titles_by_name,
        match_export_by_alias,
        ambiguous_title_names,
        fuzzy_title_match,
        load_latest_export,
        diff_export_snapshots,
        export_title_history,
        expected_export_files,
        duplicate_remote_items,
        resolve_remote_paths,
        plan_media_sync,
        apply_media_sync,
        lookup_remote_folders,
        match_media_to_titles,
        cohort_library_gaps,
        predict_title_rating,
        impute_domestic_gross,
        predict_genre_from_plot,
        recommend_wanted_titles,
        learn_title_links,
        frequent_collaborators,
        related_titles,
        expand_cohort_hops,
        catalogue_components,
        title_centrality,
        recipes_to_json,
        ingredient_usage,
        film_master_table,
        best_search_offer,
        reconcile_domestic_gross,
        person_box_office,
        top_films_by_genre_decade,
        distributor_market_share,
        profile_enriched_columns,
        box_office_wide,
        title_id_crosswalk,
        resolve_cast_names,
        classify_responses,
        fetch_run_summary,
        compact_response_log,
        extract_page_links,
        extract_page_tables,
        extract_release_totals,
        extract_page_facts,
        audit_redirects,
        flatten_details_payloads,
        discover_payload_schema,
        explode_ratings,
        outlet_agreement,
        approx_gross_quantiles,
        upsert_latest_ratings,
        stream_enrich_ratings,
        stream_enrich_details,
        stream_enrich_search,
        stream_enrich_box_office,
        stream_export_upsert,
        stream_fetch_health,
        stream_key_ledger,
    )
}
