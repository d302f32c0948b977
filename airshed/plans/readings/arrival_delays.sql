-- uses: typed_daily, typed_hourly, fire_typed_load
with arrivals as (
    select 'daily_readings' as table_name, category as feed, record_date, landed_at from typed_daily
    union all
    select 'hourly_readings', category, record_date, landed_at from typed_hourly
    union all
    select 'wildfires', 'fire_reports', start_date, reported_at
    from fire_typed_load join wildfires using (fod_id)
), feeds as (
    select table_name, feed, year(record_date)::int as year, count(*) as row_count,
        list_sort(list((landed_at::date - record_date)::int)) as days,
        avg((landed_at::date - record_date > 60)::int) as late_share
    from arrivals
    where record_date notnull
    group by all
)
select table_name, feed, year, row_count,
    days[(row_count * 50 + 99) // 100] as median_days,
    days[(row_count * 95 + 99) // 100] as p95_days,
    days[(row_count * 99 + 99) // 100] as p99_days,
    days[row_count] as max_days, late_share
from feeds
