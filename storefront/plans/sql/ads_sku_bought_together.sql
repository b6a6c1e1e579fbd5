-- For each SKU the ten others most often in the same order over 30 days, ties included (DuckDB).
with d as (select max(dt) as day from catalog_lines),
lines as (
  select data, row_number() over (partition by json_extract_string(data, '$.id') order by ts nulls first, data) as rn
  from db_changes where tbl = 'order_detail' and type in ('bootstrap-insert', 'insert')
),
bought as (
  select distinct json_extract_string(data, '$.order_id') as o, json_extract_string(data, '$.sku_id') as s
  from lines, d
  where rn = 1 and json_extract_string(data, '$.order_id') is not null and json_extract_string(data, '$.sku_id') is not null
    and strftime(try_cast(json_extract_string(data, '$.create_time') as timestamp), '%Y-%m-%d')
        between strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d') and d.day
),
n as (select s, count(*) as n from bought group by 1),
pairs as (select a.s as a, b.s as b, count(*) as c from bought a join bought b on a.o = b.o and a.s <> b.s group by 1, 2),
ranked as (select *, rank() over (partition by a order by c desc) as rk from pairs)
select d.day as dt, a as sku_id, b as other_sku_id, c as pair_order_count, na.n as order_count,
       cast(c as double) / na.n as pair_share,
       cast(c as double) * (select count(distinct o) from bought) / (cast(na.n as double) * nb.n) as lift, rk
from ranked join n na on na.s = a join n nb on nb.s = b, d where rk <= 10
