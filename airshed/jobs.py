"""Job registry. Usage: `from airshed import jobs`, then `jobs.fire_cleanse(spark, folder)`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.plans.counties.lookup import county_lookup_build
from airshed.plans.counties.shapes import county_adjacency
from airshed.plans.exposure.attribution import smoke_attribution_check
from airshed.plans.exposure.chain import catalog_to_exposure
from airshed.plans.exposure.consequences import (
    monitor_siting_priority,
    smoke_attributable_deaths,
)
from airshed.plans.exposure.distance import exposure_by_distance, exposure_downwind
from airshed.plans.exposure.fire_effects import (
    fire_before_after_pm25,
    fire_exposure_ranking,
    fire_lag_response,
)
from airshed.plans.exposure.gap_filling import pm25_neighbour_fill
from airshed.plans.exposure.hourly import exposed_person_hours, pm25_diurnal_profile
from airshed.plans.exposure.interpolation import (
    exposed_population_gap_filled,
    pm25_county_interpolation,
    pm25_interpolation_check,
)
from airshed.plans.exposure.population import (
    county_exposure_map,
    exposed_population_by_state,
    exposed_population_daily,
    exposed_population_national,
    population_weighted_pm25,
)
from airshed.plans.exposure.smoke_days import county_day_exposure, exposure_restatement
from airshed.plans.exposure.spread import regional_smoke_events, smoke_reach_hops
from airshed.plans.exposure.statistics import (
    copollutant_smoke_contrast,
    pm25_annual_statistics,
    smoke_episodes,
    smoke_excess_pm25,
)
from airshed.plans.exposure.uncertainty import (
    exposure_sensitivity,
    unmonitored_population,
)
from airshed.plans.fires.activity import active_fires_daily, fire_season_totals
from airshed.plans.fires.cleanse import (
    fire_cleanse,
    fire_cleanse_audit,
    fire_cleanse_rejects,
)
from airshed.plans.fires.hotspots import (
    county_burned_share,
    fire_hot_counties,
    fire_hotspot_grid,
)
from airshed.plans.fires.locations import (
    fire_county_conflicts,
    fire_county_resolve,
    fire_reverse_geocode,
)
from airshed.plans.fires.neighbours import (
    fire_complexes,
    fire_duplicate_reports,
    fire_nearest_site,
)
from airshed.plans.fires.typed import fire_typed_load
from airshed.plans.fires.weather import fire_weather_rates
from airshed.plans.landing.checks import (
    archive_refetch_list,
    category_inventory,
    csv_header_check,
    landing_reconcile,
)
from airshed.plans.landing.corrections import archive_corrections_apply
from airshed.plans.landing.expand import archive_expand
from airshed.plans.landing.folder_rollup import (
    catalog_to_county_day,
    category_folder_rollup,
)
from airshed.plans.landing.load import archive_direct_load
from airshed.plans.landing.poll import catalog_poll
from airshed.plans.landing.repair import archive_repair
from airshed.plans.landing.rerun import category_rerun
from airshed.plans.landing.sync import catalog_sync
from airshed.plans.models.apportionment import smoke_source_apportionment
from airshed.plans.models.classifiers import (
    fire_cause_classifier,
    smoke_event_classifier,
)
from airshed.plans.models.clusters import county_smoke_clusters
from airshed.plans.models.pm25 import pm25_next_day_forecast, pm25_no_fire_model
from airshed.plans.models.regressions import (
    pm25_method_calibration,
    smoke_effect_regression,
)
from airshed.plans.monitors.drift import pm25_site_drift
from airshed.plans.monitors.health import (
    monitor_completeness,
    monitor_outages,
    pm25_spike_flags,
    stuck_sensor_runs,
)
from airshed.plans.monitors.nowcast import county_pm25_nowcast
from airshed.plans.monitors.precision import collocated_monitor_precision
from airshed.plans.monitors.revisions import hourly_revision_upsert
from airshed.plans.monitors.sites import site_location_check, site_location_history
from airshed.plans.monitors.summaries import monitor_day_summary
from airshed.plans.monitors.wind import county_wind_daily
from airshed.plans.readings.air_quality_index import county_air_quality_index
from airshed.plans.readings.county_days import county_day_wide, pm25_county_day
from airshed.plans.readings.mending import quarantine_repair
from airshed.plans.readings.quality import (
    category_parameter_profile,
    daily_hourly_reconcile,
    readings_validate_load,
)
from airshed.plans.readings.refresh import county_day_refresh
from airshed.plans.readings.rollups import (
    daily_county_rollup,
    daily_rollup_by_sample_kind,
    hourly_county_rollup,
    rollup_reduction_audit,
)
from airshed.plans.readings.sketches import (
    hourly_quantiles_approx,
    site_days_distinct_approx,
)
from airshed.plans.readings.timeliness import arrival_delays
from airshed.streaming.alerts import stream_pm25_alerts
from airshed.streaming.archives import stream_archive_ingest
from airshed.streaming.fires import stream_fire_cleanse, stream_fire_smoke_match
from airshed.streaming.monitors import stream_monitor_silence
from airshed.streaming.readings import (
    stream_hourly_county_rollup,
    stream_pm25_rolling_mean,
)

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "landing": (
        catalog_sync,
        catalog_poll,
        archive_expand,
        category_folder_rollup,
        category_rerun,
        catalog_to_county_day,
        category_inventory,
        landing_reconcile,
        csv_header_check,
        archive_refetch_list,
        archive_repair,
        archive_corrections_apply,
        archive_direct_load,
    ),
    "readings": (
        daily_county_rollup,
        hourly_county_rollup,
        rollup_reduction_audit,
        category_parameter_profile,
        readings_validate_load,
        quarantine_repair,
        daily_rollup_by_sample_kind,
        daily_hourly_reconcile,
        arrival_delays,
        county_day_refresh,
        pm25_county_day,
        county_day_wide,
        county_air_quality_index,
        hourly_quantiles_approx,
        site_days_distinct_approx,
    ),
    "monitors": (
        hourly_revision_upsert,
        monitor_day_summary,
        site_location_history,
        county_wind_daily,
        monitor_completeness,
        monitor_outages,
        stuck_sensor_runs,
        pm25_spike_flags,
        site_location_check,
        collocated_monitor_precision,
        pm25_site_drift,
        county_pm25_nowcast,
    ),
    "counties": (
        county_lookup_build,
        county_adjacency,
    ),
    "fires": (
        fire_cleanse,
        fire_hot_counties,
        fire_reverse_geocode,
        fire_typed_load,
        fire_cleanse_audit,
        fire_cleanse_rejects,
        fire_county_resolve,
        fire_county_conflicts,
        fire_duplicate_reports,
        fire_season_totals,
        active_fires_daily,
        fire_nearest_site,
        fire_hotspot_grid,
        county_burned_share,
        fire_weather_rates,
        fire_complexes,
    ),
    "exposure": (
        exposed_population_national,
        exposed_population_by_state,
        catalog_to_exposure,
        smoke_attribution_check,
        exposure_restatement,
        county_day_exposure,
        county_exposure_map,
        exposed_population_daily,
        exposed_person_hours,
        exposure_by_distance,
        exposure_downwind,
        fire_exposure_ranking,
        exposure_sensitivity,
        smoke_excess_pm25,
        unmonitored_population,
        smoke_episodes,
        fire_before_after_pm25,
        fire_lag_response,
        pm25_annual_statistics,
        population_weighted_pm25,
        copollutant_smoke_contrast,
        pm25_diurnal_profile,
        pm25_county_interpolation,
        pm25_interpolation_check,
        exposed_population_gap_filled,
        regional_smoke_events,
        smoke_reach_hops,
        pm25_neighbour_fill,
        smoke_attributable_deaths,
        monitor_siting_priority,
    ),
    "models": (
        pm25_next_day_forecast,
        pm25_no_fire_model,
        smoke_effect_regression,
        pm25_method_calibration,
        smoke_event_classifier,
        fire_cause_classifier,
        county_smoke_clusters,
        smoke_source_apportionment,
    ),
    "streaming": (
        stream_archive_ingest,
        stream_hourly_county_rollup,
        stream_fire_cleanse,
        stream_pm25_rolling_mean,
        stream_pm25_alerts,
        stream_fire_smoke_match,
        stream_monitor_silence,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
