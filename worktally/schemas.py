"""Schemas of the export tables, and the mapping from tracker fields to report columns."""

# Tracker field ID -> report column name.
FIELD_COLUMNS = {
    "summary": "TITULO",
    "description": "DESCRIPCION",
    "status": "ESTADO",
    "issuetype": "TIPO",
    "customfield_12001": "SUBTIPO",
    "priority": "PRIORIDAD",
    "customfield_16301": "CENTRO",
    "customfield_12302": "INICIO",
    "customfield_12303": "FIN",
    "customfield_12742": "LIMITE",
    "customfield_16104": "JUSTIFICACION_LIMITE",
    "created": "CREACION",
    "updated": "ACTUALIZACION",
    "resolved": "RESOLUCION",
    "timeoriginalestimate": "HBS_ESTIMADAS",
    "timeestimate": "HBS_RESTANTES",
    "customfield_16100": "RESPONSABLE_SERVICIO",
    "customfield_16000": "TIPO_SERVICIO",
    "customfield_16002": "AGRUPADOR",
}

# Fields that every tracker has, whether or not its catalog lists them.
BUILT_IN_FIELDS = ("summary", "status", "issuetype")

_NAMED = "struct<id: string, name: string>"
_OPTION = "struct<id: string, value: string>"
_PERSON = "struct<name: string, display_name: string>"
_LINK = """struct<
    type: struct<inward: string, outward: string>,
    inward_issue: struct<key: string>,
    outward_issue: struct<key: string>
>"""
_ISSUE_FIELDS = f"""
    summary string, description string, status {_NAMED}, issuetype {_NAMED}, priority {_NAMED},
    created string, updated string, resolved string, timeoriginalestimate bigint, timeestimate bigint,
    customfield_10601 string, customfield_10602 string, customfield_12001 {_OPTION},
    customfield_12302 string, customfield_12303 string, customfield_12742 string,
    customfield_16000 {_OPTION}, customfield_16002 array<string>, customfield_16100 {_PERSON},
    customfield_16104 string, customfield_16301 array<{_OPTION}>, issuelinks array<{_LINK}>
"""
_RESPONSE = "fetched_at timestamp, http_status int, payload string"

TABLES = {
    "issues": f"source_pos bigint, issue_key string, {_ISSUE_FIELDS}",
    "issue_updates": f"""
        update_id bigint, issue_key string, change_type string, changed_at timestamp, received_at timestamp,
        {_ISSUE_FIELDS}""",
    "issue_comments": f"""
        comment_id bigint, issue_key string, created string, author {_PERSON}, body string, received_at timestamp""",
    "issue_pages": f"response_id bigint, search_id bigint, start_at bigint, {_RESPONSE}",
    "comment_payloads": f"request_id bigint, issue_key string, {_RESPONSE}",
    "sheet_rows": "workbook_id bigint, tab_name string, row_no bigint, cells array<string>",
    "projects": "project_key string, project_id string, project_name string, project_category struct<name: string>",
    "field_catalog": "field_id string, field_name string",
    "project_channels": "solucion string, codigo_canal string",
    "channel_capacity": "codigo_canal string, mes string, hbs_capacidad string",
}
