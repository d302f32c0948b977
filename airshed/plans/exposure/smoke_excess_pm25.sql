-- uses: county_day_exposure
with baselines as (
    select stcountyfp, quarter(record_date) as season, count(*) as days, median(pm25) as usual
    from county_day_exposure
    where fires = 0
    group by all
)
select d.stcountyfp, record_date, pm25, coalesce(days, 0) as baseline_days,
    case when days >= 5 then usual end as baseline_pm25,
    case when days >= 5 then greatest(round(pm25 - usual, 9), 0) end as excess_pm25,
    excess_pm25 * pop as excess_dose
from county_day_exposure d
left join baselines b on b.stcountyfp = d.stcountyfp and season = quarter(record_date)
where fires > 0
