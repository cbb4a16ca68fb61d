WITH m AS (
    SELECT line_id, host,
           regexp_extract(line, '^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\s*$',
                          ['ip', 'ru', 't', 'method', 'path', 'protocol', 'status', 'bytes', 'referer', 'ua', 'secs']) AS g
    FROM access_log
    WHERE regexp_matches(line, '^(\S+) - (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)\s*$')
), parsed AS (
    SELECT line_id, host, g.ip AS ip, nullif(g.ru, '-') AS remote_user,
           try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS req_ts,
           g.method AS method, g.path AS path, g.protocol AS protocol, CAST(g.status AS INTEGER) AS status,
           TRY_CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes, nullif(g.referer, '-') AS referer,
           g.ua AS user_agent, CAST(g.secs AS DOUBLE) AS req_seconds
    FROM m
    WHERE try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
), pv AS (
    SELECT * FROM parsed WHERE method = 'GET' AND status IN (200, 304) AND NOT starts_with(path, '/static/')
)
SELECT date_trunc('hour', p.req_ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE method = 'GET' AND status IN (200, 304) AND NOT starts_with(path, '/static/')) AS page_views,
       count(DISTINCT ip) FILTER (WHERE method = 'GET' AND status IN (200, 304) AND NOT starts_with(path, '/static/')) AS uv
FROM parsed p GROUP BY 1
