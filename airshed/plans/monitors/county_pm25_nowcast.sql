-- uses: pm25_samples
with hours as (
    select stcountyfp, sample_time, avg(sample_value) as pm25 from pm25_samples group by all
), recent as (
    select now.stcountyfp, now.sample_time, now.pm25, age, greatest(past.pm25, 0) as level,
        greatest(coalesce(min(level) over own / nullif(max(level) over own, 0), 1), 0.5) as weight
    from (select *, unnest(range(12)) as age from hours) now
    join hours past
        on past.stcountyfp = now.stcountyfp and past.sample_time = now.sample_time - to_hours(age)
    window own as (partition by now.stcountyfp, now.sample_time)
)
select stcountyfp, sample_time, any_value(pm25) as pm25, any_value(weight) as weight,
    sum(level * weight ** age) / sum(weight ** age) as nowcast_pm25
from recent
group by stcountyfp, sample_time
having count(*) filter (age < 3) >= 2
