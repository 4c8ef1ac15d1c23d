-- Rows appended per requested yellow month (2019-02 and 2019-03).
with wanted as (select * from (values (2019, 2), (2019, 3)) v(year, month)),
counts as (
    select cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) as year, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) as month, count(*) as n from yellow_tripdata
    where source_file like '%\_tripdata\_2019-02.csv.gz' escape '\' or source_file like '%\_tripdata\_2019-03.csv.gz' escape '\'
    group by 1, 2
)
select cast(w.year as integer) as year, cast(w.month as integer) as month, coalesce(c.n, 0) as n_rows
from wanted w left join counts c using (year, month)
