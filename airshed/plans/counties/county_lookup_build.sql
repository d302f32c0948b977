with counties as (
    select state, countyname, stcountyfp,
        case when countyname is null then 'NA'
            when split_part(countyname, ' ', 2) in ('County', 'Parish', 'City', 'Municipio')
                then split_part(countyname, ' ', 1)
            else array_to_string(string_split(countyname, ' ')[1:2], ' ') end as county_key,
        count(distinct zip) as zip_count
    from zip_counties
    group by state, countyname, stcountyfp
)
select *, count(*) over (partition by state, county_key) as key_rows from counties
