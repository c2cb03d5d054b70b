"""Independent DuckDB reference queries that define the expected output of each report."""

from quarterbook.functions import sql
from quarterbook.rules import sql as rules


def _growth_sql(expenses: str, keys: str) -> str:
    return f"""(
        WITH dated AS (SELECT *, ano::INT * 10 + trimestre AS period FROM {expenses}),
        ends AS (
            SELECT {keys},
                sum(valor_despesas) FILTER (period = (SELECT min(period) FROM dated))
                    AS valor_primeiro,
                sum(valor_despesas) FILTER (period = (SELECT max(period) FROM dated))
                    AS valor_ultimo
            FROM dated GROUP BY {keys})
        SELECT *, {sql.percent_change("valor_primeiro", "valor_ultimo")} AS crescimento_pct
        FROM ends WHERE valor_primeiro > 0 AND valor_ultimo > 0)"""


def build_top_growth_sql(expenses: str) -> str:
    """Build the top growth query for the given expenses table."""
    return f"""
        SELECT row_number() OVER (ORDER BY crescimento_pct DESC, cnpj, razao_social NULLS LAST)::INT
                   AS position, *
        FROM {_growth_sql(expenses, "cnpj, razao_social")} QUALIFY position <= 5"""


def build_top_states_sql(summary: str) -> str:
    """Build the top states query for the given summary table."""
    return f"""
        SELECT row_number() OVER (ORDER BY sum(valor_total) DESC, uf)::INT AS position, uf,
               sum(valor_total) AS despesa_total,
               {sql.ratio("sum(valor_total)", "count(*)")} AS media_por_operadora
        FROM {summary} WHERE uf NOTNULL GROUP BY uf QUALIFY position <= 5"""


TOP_GROWTH_SQL = build_top_growth_sql("stored_expenses")

TOP_GROWTH_BY_STATE_SQL = f"""
    SELECT uf, row_number() OVER (PARTITION BY uf ORDER BY crescimento_pct DESC, cnpj)::INT
               AS position,
           cnpj, valor_primeiro, valor_ultimo, crescimento_pct
    FROM {_growth_sql("stored_expenses", "cnpj")} JOIN stored_operators USING (cnpj)
    WHERE uf <> '' QUALIFY position <= 5"""

QUARTERLY_CHANGE_SQL = f"""
    WITH totals AS {rules.QUARTER_TOTALS}
    SELECT t.cnpj, t.ano, t.trimestre, t.valor_total,
           q.valor_total AS previous_total, y.valor_total AS year_ago_total,
           {sql.percent_change("q.valor_total", "t.valor_total")} AS quarter_pct,
           {sql.percent_change("y.valor_total", "t.valor_total")} AS year_pct
    FROM totals t
    LEFT JOIN totals q ON q.cnpj = t.cnpj AND q.quarter_no = t.quarter_no - 1
    LEFT JOIN totals y ON y.cnpj = t.cnpj AND y.quarter_no = t.quarter_no - 4"""

ROLLING_SUMMARY_SQL = f"""
    WITH totals AS (SELECT * RENAME (valor_total AS valor_despesas) FROM {rules.QUARTER_TOTALS})
    SELECT t.cnpj, t.ano, t.trimestre, count(*)::INT AS quarter_count, {rules.SUMMARY_AGGREGATES}
    FROM (SELECT * EXCLUDE (valor_despesas) FROM totals) t
    JOIN totals s ON s.cnpj = t.cnpj AND t.quarter_no - s.quarter_no BETWEEN 0 AND 2
    GROUP BY t.cnpj, t.ano, t.trimestre"""

EXPENSE_TRENDS_SQL = f"""
    WITH points AS (
        SELECT cnpj, quarter_no::HUGEINT AS x, {sql.cents("valor_total")} AS y
        FROM {rules.QUARTER_TOTALS}),
    fits AS (
        SELECT cnpj, count(*) AS n, sum(x) AS sx, sum(y) AS sy,
               n * sum(x * y) - sx * sy AS rise, n * sum(x * x) - sx * sx AS run,
               (SELECT max(x) + 1 FROM points) AS next_x
        FROM points GROUP BY cnpj HAVING n >= 3)
    SELECT cnpj, n::INT AS quarter_count, {sql.ratio("rise", "100 * run")} AS slope,
           {sql.ratio("sy * run + rise * (n * next_x - sx)", "100 * n * run")} AS next_total
    FROM fits"""

TOP_STATES_SQL = build_top_states_sql(rules.ACCEPTED_SUMMARY)

EXPENSE_STATISTICS_SQL = f"""
    WITH summary AS {rules.ACCEPTED_SUMMARY}
    SELECT coalesce(sum(valor_total), 0) AS total_despesas,
        coalesce({sql.ratio("sum(valor_total)", "count(*)")}, 0) AS media_despesas,
        coalesce(list(struct_pack(razao_social, uf, valor_total)
                      ORDER BY valor_total DESC, razao_social, uf NULLS LAST)[:5], [])
            AS top_5_operadoras,
        (SELECT coalesce(list(struct_pack(uf, total) ORDER BY total DESC, uf), [])
         FROM (SELECT uf, sum(valor_total) AS total FROM summary WHERE uf NOTNULL GROUP BY uf))
            AS despesas_por_uf
    FROM summary"""

STATE_CATEGORY_TOTALS_SQL = f"""
    WITH placed AS (
        SELECT ano::INT AS ano, cnpj, valor_despesas,
               coalesce(uf, '') AS state, coalesce(modalidade, '') AS category,
               unnest(['state_category', 'state', 'category', 'all']) AS level
        FROM stored_expenses LEFT JOIN stored_operators USING (cnpj))
    SELECT ano, level, if(level LIKE 'state%', state, '*') AS uf,
           if(level LIKE '%category', category, '*') AS modalidade,
           count(DISTINCT cnpj) AS operator_count, sum(valor_despesas) AS valor_total,
           {sql.ratio("sum(valor_despesas)", "count(DISTINCT cnpj)")} AS media_por_operadora
    FROM placed GROUP BY 1, 2, 3, 4"""

MARKET_CONCENTRATION_SQL = f"""
    WITH shares AS (
        SELECT uf, ano, trimestre, cnpj, valor_total AS total,
               valor_total / sum(valor_total) OVER market AS share,
               row_number() OVER (market ORDER BY valor_total DESC, cnpj) AS place
        FROM {rules.QUARTER_TOTALS} JOIN stored_operators USING (cnpj)
        WHERE valor_total > 0 AND uf <> ''
        WINDOW market AS (PARTITION BY uf, ano, trimestre))
    SELECT uf, ano, trimestre, count(*) AS operator_count, sum(total) AS valor_total,
           sum(total) FILTER (place <= 5) / sum(total) AS top5_share,
           sum(share * share) AS concentration, min(cnpj) FILTER (place = 1) AS leader_cnpj
    FROM shares GROUP BY ALL"""

COUNT_ABOVE_AVERAGE_SQL = f"""
    WITH above AS (
        FROM stored_expenses
        WINDOW same_quarter AS (PARTITION BY ano, trimestre)
        QUALIFY {sql.cents("valor_despesas")} * count(*) OVER same_quarter
                > sum({sql.cents("valor_despesas")}) OVER same_quarter)
    SELECT count(*) AS operadoras_acima_media_em_2_ou_3_trimestres
    FROM (SELECT 1 FROM above GROUP BY cnpj, razao_social HAVING count(*) >= 2)"""

PERIOD_STATISTICS_SQL = f"""
    SELECT *, period_key IN (min(period_key) OVER (), max(period_key) OVER ()) AS is_endpoint
    FROM (SELECT ano::INT AS ano, trimestre::INT AS trimestre,
                 ano::INT * 10 + trimestre AS period_key, count(*) AS row_count,
                 count(DISTINCT cnpj) AS operator_count, sum(valor_despesas) AS valor_total,
                 {sql.ratio("sum(valor_despesas)", "count(*)")} AS mean_amount,
                 list(valor_despesas ORDER BY valor_despesas)[(count(*) + 1) // 2] AS median_amount
          FROM stored_expenses GROUP BY 1, 2, 3)"""

ABOVE_PEER_AVERAGE_SQL = f"""
    WITH totals AS (
        SELECT cnpj, quarter_no, valor_total, coalesce(modalidade, '') AS modalidade
        FROM {rules.QUARTER_TOTALS} LEFT JOIN stored_operators USING (cnpj)),
    above AS (
        SELECT *, count(*) OVER (PARTITION BY cnpj) AS filed FROM totals
        WINDOW peers AS (PARTITION BY modalidade, quarter_no)
        QUALIFY valor_total * count(*) OVER peers > sum(valor_total) OVER peers),
    streaks AS (
        SELECT *, quarter_no - row_number() OVER (PARTITION BY cnpj ORDER BY quarter_no) AS streak
        FROM above)
    SELECT cnpj, modalidade, filed::INT AS quarters_filed, sum(quarters)::INT AS quarters_above,
           max(quarters)::INT AS longest_streak
    FROM (SELECT cnpj, modalidade, filed, streak, count(*) AS quarters FROM streaks GROUP BY ALL)
    GROUP BY ALL HAVING quarters_above >= 2"""

OPERATOR_RANKING_SQL = f"""
    SELECT *, row_number() OVER ranking AS position,
           (row_number() OVER ranking + 9) // 10 AS page_no,
           sum(valor_total) OVER ranking AS running_total,
           sum(valor_total) OVER ranking / nullif(sum(valor_total) OVER (), 0) AS running_share
    FROM {rules.OPERATOR_TOTALS} WINDOW ranking AS (ORDER BY valor_total DESC, cnpj)"""

OPERATOR_PAGE_SQL = f"""
    SELECT cnpj, razao_social, valor_total, position, count(*) OVER () AS total,
           (count(*) OVER () + 9) // 10 AS page_count
    FROM ({OPERATOR_RANKING_SQL}) QUALIFY page_no = 1"""

LIST_OPERATOR_PAGES_SQL = f"""
    WITH ranked AS (SELECT *, count(*) OVER () AS total FROM ({OPERATOR_RANKING_SQL})),
    asked AS (
        SELECT DISTINCT coalesce(page_no, 1) AS page_no, coalesce(page_size, 10) AS page_size
        FROM lookup_requests WHERE kind = 'list' AND coalesce(page_size, 10) BETWEEN 1 AND 100)
    SELECT asked.page_no, page_size, position, cnpj, razao_social, valor_total, total,
           (total + page_size - 1) // page_size AS page_count
    FROM asked JOIN ranked ON (position - 1) // page_size + 1 = asked.page_no"""

OPERATOR_DETAILS_SQL = f"""
    SELECT *
    FROM (SELECT DISTINCT request_id, {sql.padded_cnpj("cnpj")} AS cnpj
          FROM lookup_requests WHERE kind = 'detail')
    JOIN {rules.OPERATOR_PROFILES} USING (cnpj)"""

_HISTORY_POSITION = "row_number() OVER (PARTITION BY cnpj ORDER BY ano, trimestre, id)"
_HISTORY_LIST = """
    list(struct_pack(trimestre := trimestre::INT, ano := ano::INT, valor_despesas := valor_despesas)
         ORDER BY ano, trimestre, id)"""

OPERATOR_HISTORY_SQL = f"""
    SELECT id, cnpj, {_HISTORY_POSITION} AS position, ano::INT AS ano, trimestre::INT AS trimestre,
           valor_despesas
    FROM stored_expenses
    WHERE cnpj IN (SELECT {sql.padded_cnpj("cnpj")} FROM lookup_requests WHERE kind = 'history')"""

OPERATOR_DOCUMENTS_SQL = f"""
    SELECT cnpj, registro_ans, razao_social, modalidade, uf, coalesce(history, []) AS despesas
    FROM {rules.OPERATOR_PROFILES}
    LEFT JOIN (SELECT cnpj, {_HISTORY_LIST} AS history FROM stored_expenses GROUP BY cnpj)
    USING (cnpj)"""

OPERATOR_HISTORY_PAGES_SQL = f"""
    SELECT cnpj, page_no, {_HISTORY_LIST} AS despesas
    FROM (SELECT *, ({_HISTORY_POSITION} + 999) // 1000 AS page_no FROM stored_expenses)
    GROUP BY cnpj, page_no"""

FORMATTED_OPERATOR_REPORT_SQL = f"""
    SELECT cnpj, {sql.format_cnpj("cnpj")} AS cnpj_text, razao_social,
           coalesce('R$' || chr(160) || replace(format('{{:,}}', cents // 100), ',', '.')
                    || ',' || lpad((cents % 100)::VARCHAR, 2, '0'), '-') AS valor_text
    FROM {rules.OPERATOR_PROFILES}
    LEFT JOIN (SELECT cnpj, {sql.cents("valor_total")} AS cents FROM {rules.OPERATOR_TOTALS})
    USING (cnpj)"""

_SEARCH_PREDICATE = f"""(
    contains(lower(coalesce(razao_social, '')), search_text)
    OR contains({sql.digits("cnpj")}, nullif({sql.digits("search_text")}, '')))"""

SEARCH_OPERATORS_SQL = f"""
    SELECT *
    FROM (SELECT unnest(['saúde', 'odonto', '12.3', '24h', '%', '']) AS search_text)
    JOIN {rules.OPERATOR_TOTALS} ON {_SEARCH_PREDICATE}"""

INDEX_OPERATOR_SEARCH_SQL = SEARCH_OPERATORS_SQL

SEARCH_REQUEST_MATCHES_SQL = f"""
    WITH searches AS (
        SELECT lower(coalesce({sql.trimmed("search_text")}, '')) AS search_text,
               count(DISTINCT request_id) AS request_count
        FROM lookup_requests WHERE kind = 'search' GROUP BY 1)
    SELECT search_text, request_count, count(cnpj) AS match_count,
           first(cnpj ORDER BY valor_total DESC, cnpj) AS top_cnpj
    FROM searches LEFT JOIN {rules.OPERATOR_TOTALS} ON {_SEARCH_PREDICATE} GROUP BY ALL"""

QUARTERLY_CLAIMS_RATIO_SQL = f"""
    WITH moves AS (
        SELECT *, closing::DECIMAL(28,2) - opening AS movement FROM {rules.ACCOUNT_LINES}
        WHERE movement NOTNULL {sql.first_row_per_key("reg_ans, ano, trimestre, account", "line_id")})
    SELECT reg_ans, ano, trimestre, c.closing AS claims_closing, c.movement AS claims_movement,
           r.movement AS revenue_movement,
           CASE WHEN r.movement > 0 THEN {sql.ratio("100 * c.movement", "r.movement")} END
               AS claims_pct
    FROM (FROM moves WHERE account = '41') c
    LEFT JOIN (FROM moves WHERE account = '31') r USING (reg_ans, ano, trimestre)"""

CLAIMS_BY_STATE_AS_OF_SQL = f"""
    WITH filings AS (
        FROM {rules.CLAIMS} WHERE reg_ans NOTNULL
        {sql.first_row_per_key("reg_ans, ano, trimestre", "line_id")}),
    placed AS (
        SELECT ano, trimestre, closing, coalesce({sql.trimmed("uf")}, '') AS uf
        FROM filings LEFT JOIN registry_editions
            ON {sql.registration("registro_ans")} = reg_ans AND published_at <= received_at
        {sql.first_row_per_key("line_id", "published_at DESC, row_id")})
    SELECT ano, trimestre, uf, count(*) AS filing_count, sum(closing) AS valor_total
    FROM placed GROUP BY ALL"""
