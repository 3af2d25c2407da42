"""Each named query against its reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from quarry.operators import crawls as crawl_ops
from quarry.operators import graph as graph_ops
from quarry.operators import matrix as matrix_ops
from quarry.operators import pagerank as pagerank_ops
from quarry.operators import sales as sales_ops
from quarry.operators import weather as weather_ops
from quarry.plans import queries as q
from quarry.sources import graph_text, matrix_text
from quarry.sources import sales as sales_src
from quarry.sources import weather as weather_src
from rowcompare import same_rows

FEEDS = ["sales_feed", "station_obs", "page_dump", "adjacency_feed", "coo_feed", "vector_feed", "crawl_feed"]

CASES = [
    (q.read_sales_feed, sales_src.READ_SALES_FEED_SQL),
    (q.read_sales_csv, sales_src.READ_SALES_CSV_SQL),
    (q.read_station_obs, weather_src.READ_STATION_OBS_SQL),
    (q.station_obs_rejects, weather_src.STATION_OBS_REJECTS_SQL),
    (q.read_page_dump, graph_text.READ_PAGE_DUMP_SQL),
    (q.article_pages, graph_text.ARTICLE_PAGES_SQL),
    (q.read_adjacency, graph_text.READ_ADJACENCY_SQL),
    (q.adjacency_rejects, graph_text.ADJACENCY_REJECTS_SQL),
    (q.read_coo, matrix_text.READ_COO_SQL),
    (q.coo_rejects, matrix_text.COO_REJECTS_SQL),
    (q.read_vector, matrix_text.READ_VECTOR_SQL),
    (q.sales_by_country, sales_ops.SALES_BY_COUNTRY_SQL),
    (q.sales_by_country_csv, sales_ops.SALES_BY_COUNTRY_CSV_SQL),
    (q.sales_revenue_monthly, sales_ops.SALES_REVENUE_MONTHLY_SQL),
    (q.temperature_readings, weather_src.TEMPERATURE_READINGS_SQL),
    (q.station_means, weather_ops.STATION_MEANS_SQL),
    (q.station_means_blank_skip, weather_ops.STATION_MEANS_BLANK_SKIP_SQL),
    (q.station_tmax_stats, weather_ops.STATION_TMAX_STATS_SQL),
    (q.file_station_summaries, weather_ops.FILE_STATION_SUMMARIES_SQL),
    (q.merge_station_summaries, weather_ops.MERGE_STATION_SUMMARIES_SQL),
    (q.station_year_means, weather_ops.STATION_YEAR_MEANS_SQL),
    (q.late_readings, weather_ops.LATE_READINGS_SQL),
    (q.station_trends, weather_ops.STATION_TRENDS_SQL),
    (q.link_history, crawl_ops.LINK_HISTORY_SQL),
    (q.adjacency_graph, graph_ops.ADJACENCY_GRAPH_SQL),
    (q.adjacency_to_edges, graph_ops.ADJACENCY_TO_EDGES_SQL),
    (q.all_vertices, graph_ops.ALL_VERTICES_SQL),
    (q.ghost_targets, graph_ops.GHOST_TARGETS_SQL),
    (q.close_graph, graph_ops.CLOSE_GRAPH_SQL),
    (q.pages_without_inlinks, graph_ops.PAGES_WITHOUT_INLINKS_SQL),
    (q.graph_size, graph_ops.GRAPH_SIZE_SQL),
    (q.vertex_index, graph_ops.VERTEX_INDEX_SQL),
    (q.encode_edges, graph_ops.ENCODE_EDGES_SQL),
    (q.transition_matrix, graph_ops.TRANSITION_MATRIX_SQL),
    (q.uniform_ranks, pagerank_ops.UNIFORM_RANKS_SQL),
    (q.rank_contributions, pagerank_ops.RANK_CONTRIBUTIONS_SQL),
    (q.dangling_mass, pagerank_ops.DANGLING_MASS_SQL),
    (q.damped_update, pagerank_ops.DAMPED_UPDATE_SQL),
    (q.pagerank_standard, pagerank_ops.PAGERANK_STANDARD_SQL),
    (q.top_ranked_pages, pagerank_ops.TOP_RANKED_PAGES_SQL),
    (q.decode_top_ranks, pagerank_ops.DECODE_TOP_RANKS_SQL),
    (q.matmul, matrix_ops.MATMUL_SQL),
    (q.matrix_vector_product, matrix_ops.MATRIX_VECTOR_PRODUCT_SQL),
    (q.scale_by_column_sums, matrix_ops.SCALE_BY_COLUMN_SUMS_SQL),
    (q.matrix_diff, matrix_ops.MATRIX_DIFF_SQL),
    (q.matrix_size, matrix_ops.MATRIX_SIZE_SQL),
    (q.coo_to_sparse_rows, matrix_ops.COO_TO_SPARSE_ROWS_SQL),
    (q.top_vector_entries, matrix_ops.TOP_VECTOR_ENTRIES_SQL),
    (q.identity_product_check, matrix_ops.IDENTITY_PRODUCT_CHECK_SQL),
]


def _tables(data_dir, which):
    path = os.path.join(data_dir, which)
    if not os.path.isdir(path):
        pytest.skip(f"no {which} tables")
    return path


def _duck(tables):
    con = duckdb.connect()
    for t in FEEDS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, which, query, sql):
    tables = _tables(data_dir, which)
    got = query(spark, tables).collect()
    expected = _duck(tables).sql(sql).fetchall()
    ok, why = same_rows(got, expected, *((1e-6, 1e-6) if query is q.station_trends else ()))
    assert ok, why
