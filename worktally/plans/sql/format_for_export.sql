WITH timed AS (
    SELECT *, (epoch_us(FIN) - epoch_us(INICIO) - DIAS * 86400000000) // 1000000 AS rest FROM clean_issues
)
SELECT CLAVE, coalesce(TITULO, '') AS TITULO, coalesce(strftime(INICIO, '%Y-%m-%d %H:%M:%S'), '') AS INICIO,
    coalesce(DIAS::VARCHAR, '') AS DIAS,
    coalesce(
        printf('%d days %s%02d:%02d:%02d', DIAS, if(DIAS < 0, '+', ''), rest // 3600, rest // 60 % 60, rest % 60), ''
    ) AS duration,
    coalesce(upper((FIN > LIMITE)::VARCHAR), '') AS past_deadline,
    coalesce((HBS_RESTANTES / nullif(HBS_ESTIMADAS, 0))::VARCHAR, '') AS remaining_ratio
FROM timed
