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
), pts AS (
    SELECT line_id, ip, req_ts, CASE WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
               AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
          THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
               + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n FROM parsed
), located AS (
    SELECT p.line_id, p.ip, p.req_ts, r.province, r.city, r.isp
    FROM pts p LEFT JOIN ip_ranges r ON p.n BETWEEN r.ip_start AND r.ip_end
), per AS (
    SELECT coalesce(isp, 'unknown') AS isp, count(*) AS requests, count(DISTINCT ip) AS ips,
           count(DISTINCT province) AS provinces
    FROM located GROUP BY 1
)
SELECT isp, requests, ips, provinces, requests / sum(requests) OVER () AS request_share FROM per
