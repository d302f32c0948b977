-- uses: hourly_revision_upsert
with days as (
    select state_code, county_code, site_num, parameter_code, poc, sample_time::date as day,
        count(*) as reported, count(sample_value) as usable
    from hourly_revision_upsert
    group by all
)
select state_code, county_code, site_num, parameter_code, poc,
    date_trunc('month', day)::date as month_start,
    sum(reported)::bigint as reported_hours, sum(usable)::bigint as valid_hours,
    count(*) filter (usable >= 18) as complete_days,
    sum(usable) / (24 * day(last_day(min(day)))) as completeness
from days
group by all
