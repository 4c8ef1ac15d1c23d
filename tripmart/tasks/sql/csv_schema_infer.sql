-- Inferred type of every header column of every delivered file.
with
split as (
    select source_file, line_number,
        list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                       lambda f: replace(regexp_replace(f, '^"(.*)"$', '\1'), '""', '"')) as fields
    from trip_csv_lines
),
headers as (
    select source_file, fields as header from split where line_number = 1
),
header_columns as (
    select source_file, unnest(header) as column_name, unnest(range(1, len(header) + 1)) as pos from headers
),
cells as (
    select s.source_file, unnest(s.fields) as value, unnest(range(1, len(s.fields) + 1)) as pos
    from split s join headers h using (source_file)
    where s.line_number > 1 and len(s.fields) = len(h.header)
),
stats as (
    select source_file, pos,
        bool_and(regexp_full_match(value, '[+-]?\d+')) as all_int,
        bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) as all_double,
        bool_and(regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') and try_cast(value as timestamp) is not null) as all_time
    from cells where value != ''
    group by source_file, pos
),
inferred as (
    select c.source_file, c.column_name,
        case when s.all_int is null then 'null' when s.all_int then 'bigint' when s.all_double then 'double'
             when s.all_time then 'timestamp' else 'string' end as inferred_type
    from header_columns c left join stats s using (source_file, pos)
)
select * from inferred
