SELECT source_pos, issue_key, summary, description, status.name AS status, issuetype.name AS issuetype,
    customfield_12001.value AS customfield_12001, priority.name AS priority,
    CASE WHEN customfield_16301 IS NOT NULL
        THEN coalesce(list_aggregate([site.value FOR site IN customfield_16301], 'string_agg', ', '), '')
    END AS customfield_16301,
    customfield_12302, customfield_12303, customfield_12742, customfield_16104, created, updated, resolved,
    timeoriginalestimate, timeestimate, customfield_16100.name AS customfield_16100,
    customfield_16000.value AS customfield_16000,
    CASE WHEN customfield_16002 IS NOT NULL
        THEN coalesce(list_aggregate(customfield_16002, 'string_agg', ', '), '')
    END AS customfield_16002
FROM issues
