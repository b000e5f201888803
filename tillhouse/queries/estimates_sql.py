"""DuckDB SQL for the only approximate query whose result is exact."""

from __future__ import annotations

from tillhouse.queries.common_sql import CLEAN_CTES

APPROX_HEAVY_BUYERS = f"""
    WITH {CLEAN_CTES}
    SELECT id_client, count(*) AS nb_achats, (sum(count(*)) OVER ())::BIGINT AS nb_total
    FROM purchases WHERE id_client IS NOT NULL GROUP BY 1 QUALIFY nb_achats * 1000 >= nb_total
"""
