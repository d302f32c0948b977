-- uses: typed_readings
select cadence, category, parameter_code, units_of_measure,
    count(*) as row_count,
    count(distinct source_file) as file_count,
    count(*) filter (not exists (
        select 1 from category_map m
        where m.category = r.category and starts_with(r.source_file, m.file_prefix)
    )) as misfiled_rows,
    count(*) filter (measure is null) as null_values,
    count(*) filter (measure is not null and value is null) as malformed_values,
    min(value) as min_value, max(value) as max_value,
    min(record_date) as first_date, max(record_date) as last_date
from typed_readings r
group by cadence, category, parameter_code, units_of_measure
