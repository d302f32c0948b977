-- Among a monitor's samples of one value, the time minus the rank is constant within a run.
-- uses: hourly_revision_upsert
with anchored as (
    select *, sample_time - to_hours(row_number() over (
        partition by state_code, county_code, site_num, parameter_code, poc, sample_value
        order by sample_time
    )) as anchor
    from hourly_revision_upsert
    where sample_value notnull
)
select state_code, county_code, site_num, parameter_code, poc,
    min(sample_time) as first_hour, max(sample_time) as last_hour,
    count(*) as run_hours, sample_value
from anchored
group by state_code, county_code, site_num, parameter_code, poc, sample_value, anchor
having count(*) >= 6
