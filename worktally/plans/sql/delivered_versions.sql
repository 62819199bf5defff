-- Every export row and every distinct update, cleaned. Export rows have a source_pos, updates an update_id.
WITH delivered AS (
    SELECT * FROM issues
    UNION ALL BY NAME
    SELECT DISTINCT * FROM issue_updates
), flat AS (
    SELECT source_pos, update_id, make_timestamp(epoch_us(changed_at)) AS changed_at, issuelinks,
        coalesce(change_type = 'deleted', false) AS is_deleted,
        issue_key AS CLAVE,
        nullif(summary, '') AS TITULO,
        nullif(description, '') AS DESCRIPCION,
        nullif(status.name, '') AS ESTADO,
        nullif(issuetype.name, '') AS TIPO,
        nullif(customfield_12001.value, '') AS SUBTIPO,
        nullif(priority.name, '') AS PRIORIDAD,
        nullif(list_aggregate([site.value FOR site IN customfield_16301], 'string_agg', ', '), '') AS CENTRO,
        nullif(customfield_16104, '') AS JUSTIFICACION_LIMITE,
        nullif(updated, '') AS ACTUALIZACION,
        nullif(customfield_16100.name, '') AS RESPONSABLE_SERVICIO,
        nullif(customfield_16000.value, '') AS TIPO_SERVICIO,
        nullif(list_aggregate(customfield_16002, 'string_agg', ', '), '') AS AGRUPADOR,
        timeoriginalestimate AS estimated_seconds,
        timeestimate AS remaining_seconds,
        [customfield_12302, customfield_12303, customfield_12742, created, resolved] AS time_texts,
        [
            CASE
                WHEN t LIKE '0000%' THEN NULL
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                    THEN TRY_CAST(t AS TIMESTAMP)
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
                    THEN make_timestamp(epoch_us(TRY_CAST(t AS TIMESTAMPTZ)))
            END
            FOR t IN time_texts
        ] AS times
    FROM delivered
)
SELECT *,
    times[1] AS INICIO, times[2] AS FIN, times[3] AS LIMITE, times[4] AS CREACION, times[5] AS RESOLUCION,
    split_part(CLAVE, '-', 1) AS SOLUCION,
    string_split(DESCRIPCION, '-')[2] AS FASE,
    list_position(['APS', 'RP', 'PRE', 'IMP', 'ARR', 'CON', 'EXT', 'PN3'], FASE) AS phase_no,
    upper(nullif(regexp_extract(DESCRIPCION, '^([A-Za-z0-9]+-[A-Za-z0-9]+-[A-Za-z0-9]+-\d+(\.\d+)?)#', 1), ''))
        AS CLAVE_MCMI,
    CENTRO || '_' || CLAVE_MCMI AS ICLAVE,
    estimated_seconds / 3600 AS HBS_ESTIMADAS,
    remaining_seconds / 3600 AS HBS_RESTANTES,
    floor((epoch_us(FIN) - epoch_us(INICIO)) / 86400000000)::BIGINT AS DIAS,
    CASE ESTADO
        WHEN 'Abierta' THEN 'BACKLOG' WHEN 'Cerrada' THEN 'CERRADA' WHEN 'Pdte. Información' THEN 'BLOQUEADA'
        ELSE 'EN_CURSO'
    END AS ESTADO_AGRUPADO,
    CASE WHEN is_deleted THEN 'DELETED' ELSE ESTADO_AGRUPADO END AS state,
    list_filter(
        flatten([
            [
                {'edge_pos': 2 * n - 2, 'RELACION': link.type.inward, 'CLAVE_DESTINO': link.inward_issue.key},
                {'edge_pos': 2 * n - 1, 'RELACION': link.type.outward, 'CLAVE_DESTINO': link.outward_issue.key}
            ]
            FOR link, n IN issuelinks
        ]),
        lambda edge: edge.RELACION IS NOT NULL AND edge.CLAVE_DESTINO IS NOT NULL
    ) AS edges
FROM flat
