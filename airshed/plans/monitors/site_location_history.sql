-- uses: typed_daily
with days as (
    select distinct on (state_code, county_code, site_num, record_date) *
    from typed_daily
    where stcountyfp || site_num notnull and record_date notnull
        and abs(lat) <= 90 and abs(lon) <= 180
    order by landed_at desc, lat desc, lon desc
), moves as (
    select *, row_number() over by_date as day_number, count(*) over site as days
    from days
    window site as (partition by state_code, county_code, site_num),
        by_date as (partition by state_code, county_code, site_num order by record_date)
    qualify [lat, lon] is distinct from lag([lat, lon]) over by_date
)
select state_code, county_code, site_num, (row_number() over by_date)::int as version,
    lat as latitude, lon as longitude,
    record_date as valid_from, lead(record_date) over by_date as valid_to,
    coalesce(lead(day_number) over by_date, days + 1) - day_number as days_seen
from moves
window by_date as (partition by state_code, county_code, site_num order by record_date)
