SELECT DISTINCT source, target FROM {{ view_reads }}
