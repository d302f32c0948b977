-- uses: typed_readings
with county_days as (
    select cadence, parameter_code, stcountyfp, record_date, avg(value) as level
    from typed_readings
    where parameter_code notnull and stcountyfp notnull and record_date notnull and value notnull
    group by all
)
select parameter_code, stcountyfp, year(record_date)::int as year,
    count(*) filter (d.level notnull and h.level notnull) as both_days,
    count(*) filter (h.level is null) as daily_only_days,
    count(*) filter (d.level is null) as hourly_only_days,
    round(avg(abs(d.level - h.level)), 9) as mean_abs_gap,
    round(max(abs(d.level - h.level)), 9) as max_abs_gap
from (from county_days where cadence = 'daily') d
full join (from county_days where cadence = 'hourly') h
    using (parameter_code, stcountyfp, record_date)
group by all
