-- uses: hourly_revision_upsert
with samples as (
    select struct_pack(state_code, county_code, site_num, parameter_code, poc) as monitor,
        sample_time, sample_value
    from hourly_revision_upsert
    where sample_value notnull and parameter_code != '70202'
), windows as (
    select monitor, sample_time - to_hours(back) as first_hour, avg(sample_value) as mean
    from samples, range(8) as steps(back)
    group by all
    having count(*) >= 6
), window_days as (
    select monitor, first_hour::date as record_date, count(*) as valid, max(mean) as highest
    from windows
    group by all
), days as (
    select monitor, sample_time::date as record_date, count(*) as samples,
        round(avg(sample_value), 9) as mean_value, max(sample_value) as max_value,
        first(hour(sample_time) order by sample_value desc, sample_time)::int as max_hour
    from samples
    group by all
)
select unnest(days.monitor), record_date, samples, mean_value, max_value, max_hour,
    coalesce(valid, 0) as valid_windows, round(highest, 9) as max_8h_mean
from days
left join window_days using (monitor, record_date)
