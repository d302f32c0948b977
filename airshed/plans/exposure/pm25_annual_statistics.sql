-- uses: county_day_exposure
with years as (
    select stcountyfp, year(record_date)::int as year, count(*) as measured_days,
        count(*) filter (is_high) as high_days, count(*) filter (is_smoke) as smoke_days,
        avg(pm25) as mean_pm25,
        list(pm25 order by pm25)[(98 * measured_days + 99) // 100] as p98_pm25,
        avg(pm25) filter (not is_smoke) as mean_without_smoke,
        (list(pm25 order by pm25) filter (not is_smoke))[
            (98 * (measured_days - smoke_days) + 99) // 100
        ] as p98_without_smoke
    from county_day_exposure
    group by stcountyfp, year(record_date)
)
select a.*, (a.p98_pm25 + b.p98_pm25 + c.p98_pm25) / 3 as p98_three_year
from years a
left join years b on b.stcountyfp = a.stcountyfp and b.year = a.year - 1
left join years c on c.stcountyfp = a.stcountyfp and c.year = a.year - 2
