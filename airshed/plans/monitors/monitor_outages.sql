-- uses: hourly_revision_upsert
select state_code, county_code, site_num, parameter_code, poc,
    sample_time + interval 1 hour as first_missing,
    lead(sample_time) over in_order - interval 1 hour as last_missing,
    date_diff('hour', first_missing, last_missing) + 1 as missing_hours,
    sample_value as value_before, lead(sample_value) over in_order as value_after
from hourly_revision_upsert
where sample_value notnull
window in_order as (
    partition by state_code, county_code, site_num, parameter_code, poc order by sample_time
)
qualify missing_hours >= 6
