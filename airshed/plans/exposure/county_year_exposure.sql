-- Each county's measured, high and smoke days per year.
-- uses: county_day_exposure
select stcountyfp, year(record_date)::int as year, pop, count(*) as measured_days,
    count(*) filter (is_high) as high_days, count(*) filter (is_smoke) as smoke_days,
    max(pm25) filter (is_smoke) as peak_smoke_pm25
from county_day_exposure
group by all
