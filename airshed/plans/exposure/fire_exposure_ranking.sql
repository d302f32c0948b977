-- uses: county_day_exposure
with shares as (
    select fod_id, year(start_date)::int as start_year, cause, count(*) as smoke_days,
        max(pm25) as peak_pm25,
        sum(pop * if(d.acres > 0, f.acres / d.acres, 1 / d.fires)) as person_days
    from county_day_exposure d
    join county_fires f using (stcountyfp)
    where is_smoke and record_date - start_date between 0 and 7
    group by all
)
select *,
    (rank() over (partition by start_year order by round(person_days, 3) desc))::int as year_rank
from shares
