"""Reference SQL (DuckDB) for the model-based queries.

These state scores and learned models straight from the definitions: the
inverse by Gauss-Jordan elimination in a recursive CTE, and learning by
expanding every click into its cascade, one row per (click, examined entry),
and summing per product. The statements are assembled from shared parts
because the same model preparation and context vector appear in each.
"""

D = 6  # dimension of the context vector: four user then two product features
U = ["norm_offline_transactions", "norm_offline_atv", "norm_online_transactions",
     "norm_online_atv"]
P = ["norm_global_popularity", "norm_co_occurrence"]

_IDX = ", ".join(str(i) for i in range(1, D + 1))

ENTRIES = """e AS MATERIALIZED (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings)"""

MODELS = f"""mm AS MATERIALIZED (
  SELECT productCode, {P[0]}, {P[1]},
         CAST(A_I AS DOUBLE[][]) AS A, CAST(b_i AS DOUBLE[]) AS b,
         coalesce(len(A_I) = {D} AND list_bool_and([coalesce(len(r) = {D} AND list_count(r) = {D}, false)
                                               FOR r IN A_I]), false) AS a_ok,
         coalesce(len(b_i) = {D} AND list_count(b_i) = {D}, false) AS b_ok
  FROM product_matrices),
gj(productCode, k, m, det) AS (
  SELECT productCode, 0,
         [list_concat(A[i], [CAST(CASE WHEN i = j THEN 1 ELSE 0 END AS DOUBLE) FOR j IN range(1, {D + 1})])
          FOR i IN range(1, {D + 1})], CAST(1 AS DOUBLE)
  FROM mm WHERE a_ok
  UNION ALL
  SELECT productCode, k + 1,
         [CASE WHEN i = k + 1 THEN [v / m[k + 1][k + 1] FOR v IN m[k + 1]]
               ELSE [m[i][j] - m[i][k + 1] * m[k + 1][j] / m[k + 1][k + 1] FOR j IN range(1, {2 * D + 1})]
          END FOR i IN range(1, {D + 1})],
         det * m[k + 1][k + 1]
  FROM gj WHERE k < {D} AND m[k + 1][k + 1] <> 0),
inv AS (SELECT productCode, det, [r[{D + 1}:{2 * D}] FOR r IN m] AS inv FROM gj WHERE k = {D}),
prep AS MATERIALIZED (
  SELECT mm.productCode, mm.{P[0]}, mm.{P[1]}, mm.a_ok, mm.b_ok,
         coalesce(abs(inv.det) > 1e-12, false) AND mm.a_ok AS invertible,
         coalesce(abs(inv.det) > 1e-12, false) AND mm.a_ok AND mm.b_ok AS model_ok,
         inv.inv, inv.det,
         CASE WHEN coalesce(abs(inv.det) > 1e-12, false) AND mm.b_ok
              THEN [list_sum([r[j] * mm.b[j] FOR j IN range(1, {D + 1})]) FOR r IN inv.inv]
              ELSE CAST([{", ".join(["0"] * D)}] AS DOUBLE[]) END AS theta
  FROM mm LEFT JOIN inv ON inv.productCode = mm.productCode)"""


def _scored(alpha: float = 1.0, product_source: str = "prep") -> str:
    x = ", ".join([f"u.{c}" for c in U] + [f"p.{c}" for c in P])
    return f"""x AS (
  SELECT e.customerId, e.position, e.productCode, [{x}] AS features,
         p.productCode IS NOT NULL AS has_model, p.model_ok, p.theta, p.inv
  FROM e LEFT JOIN user_features u ON u.customerId = e.customerId
         LEFT JOIN {product_source} p ON p.productCode = e.productCode),
s AS (
  SELECT customerId, position, productCode, features,
         has_model AND list_count(features) = {D} AS present, model_ok,
         list_sum([theta[i] * features[i] FOR i IN range(1, {D + 1})]) AS raw,
         sqrt(list_sum([features[i] * list_sum([inv[i][j] * features[j] FOR j IN range(1, {D + 1})])
                        FOR i IN range(1, {D + 1})])) AS spread
  FROM x),
scored AS (
  SELECT customerId, position, productCode,
         CASE WHEN NOT present THEN NULL WHEN model_ok THEN raw ELSE 0.0 END AS raw_score,
         CASE WHEN NOT present THEN NULL WHEN model_ok THEN {alpha} * spread ELSE 0.0 END AS uncertainty,
         CASE WHEN present THEN model_ok END AS model_ok
  FROM s),
ranked AS (
  SELECT *, raw_score + uncertainty AS ucb_score,
         CAST(row_number() OVER (PARTITION BY customerId
                                 ORDER BY round(raw_score + uncertainty, 9) DESC NULLS LAST, position)
              AS INTEGER) AS new_position
  FROM scored)"""


PRODUCT_THETA = f"""WITH RECURSIVE {MODELS}
SELECT productCode, model_ok, theta FROM prep"""

MODEL_INVERSE = f"""WITH RECURSIVE {MODELS}
SELECT productCode, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, inv[i][j] AS value
FROM prep, range(1, {D + 1}) ti(i), range(1, {D + 1}) tj(j) WHERE invertible"""

VALIDATE_MODELS = f"""WITH RECURSIVE {MODELS}
SELECT prep.productCode, prep.a_ok AS a_shape_ok, prep.b_ok AS b_shape_ok,
       prep.a_ok AND list_bool_and([list_bool_and([mm.A[i][j] = mm.A[j][i] FOR j IN range(1, {D + 1})])
                                    FOR i IN range(1, {D + 1})]) AS symmetric,
       prep.invertible, prep.model_ok
FROM prep JOIN mm ON mm.productCode = prep.productCode"""

CANDIDATE_SCORES = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored()}
SELECT customerId, position, productCode, raw_score, uncertainty, ucb_score, model_ok FROM ranked"""

RANK_BY_UCB = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored()}
SELECT customerId, productCode, position AS old_position, new_position FROM ranked"""

TOP_K_RECOMMENDATIONS = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored()}
SELECT customerId, new_position AS rank, productCode, ucb_score FROM ranked WHERE new_position <= 5"""

EXPLOIT_ONLY_RERANK = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored(alpha=0.0)}
SELECT customerId, position AS old_position, productCode, new_position, raw_score FROM ranked"""

RERANK_ALL_USERS = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored()},
packed AS (SELECT customerId, map_from_entries(list((new_position, productCode) ORDER BY new_position))
                  AS product_rankings FROM ranked GROUP BY customerId)
SELECT r.customerId, coalesce(p.product_rankings, r.product_rankings) AS product_rankings
FROM user_product_rankings r LEFT JOIN packed p ON p.customerId = r.customerId"""

RERANK_ACTIVE_USERS = f"""WITH RECURSIVE {ENTRIES}, {MODELS}, {_scored()},
packed AS (SELECT customerId, map_from_entries(list((new_position, productCode) ORDER BY new_position))
                  AS product_rankings FROM ranked
           WHERE customerId IN (SELECT user_id FROM add_to_cart_data WHERE user_id IS NOT NULL)
           GROUP BY customerId)
SELECT r.customerId, coalesce(p.product_rankings, r.product_rankings) AS product_rankings
FROM user_product_rankings r LEFT JOIN packed p ON p.customerId = r.customerId"""

# Cold start: every catalog product with identity A and zero b, so ucb = |x|.
COLD_START_RERANK = f"""WITH RECURSIVE {ENTRIES},
cold AS (SELECT productCode, {P[0]}, {P[1]}, true AS model_ok, CAST([{", ".join(["0"] * D)}] AS DOUBLE[]) AS theta,
                [[CAST(CASE WHEN i = j THEN 1 ELSE 0 END AS DOUBLE) FOR j IN range(1, {D + 1})]
                 FOR i IN range(1, {D + 1})] AS inv
         FROM product_features), {_scored(product_source="cold")}
SELECT customerId, position AS old_position, productCode, new_position, ucb_score FROM ranked"""

_CASCADE = f"""ev AS (SELECT DISTINCT * FROM add_to_cart_data WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
{ENTRIES},
pos AS (SELECT customerId, productCode, min(position) AS position
        FROM e WHERE productCode IS NOT NULL GROUP BY customerId, productCode),
m AS MATERIALIZED (SELECT ev.event_id, ev.user_id, ev.item_id, pos.position AS click_position
                   FROM ev JOIN pos ON pos.customerId = ev.user_id AND pos.productCode = ev.item_id),
c AS MATERIALIZED (
  SELECT m.event_id, e.customerId, e.position, e.productCode,
         CASE WHEN e.productCode = m.item_id THEN 1 ELSE 0 END AS reward
  FROM m JOIN e ON e.customerId = m.user_id
  WHERE e.position <= m.click_position AND e.productCode IS NOT NULL),
mm AS MATERIALIZED (
  SELECT productCode, {P[0]}, {P[1]},
         CAST(A_I AS DOUBLE[][]) AS A, CAST(b_i AS DOUBLE[]) AS b,
         coalesce(len(A_I) = {D} AND list_bool_and([coalesce(len(r) = {D} AND list_count(r) = {D}, false)
                                               FOR r IN A_I]), false)
         AND coalesce(len(b_i) = {D} AND list_count(b_i) = {D}, false) AS ok
  FROM product_matrices),
obs AS MATERIALIZED (
  SELECT c.event_id, c.position, c.productCode, c.reward,
         [{", ".join([f"u.{c}" for c in U] + [f"mm.{c}" for c in P])}] AS x, mm.A, mm.b
  FROM c JOIN user_features u ON u.customerId = c.customerId
         JOIN mm ON mm.productCode = c.productCode
  WHERE mm.ok)"""

_USED = f"(SELECT * FROM obs WHERE list_count(x) = {D})"

_SUMS = ",\n         ".join(
    [f"sum(x[{i}] * x[{j}]) AS xx_{i}_{j}" for i in range(1, D + 1) for j in range(1, D + 1)]
    + [f"sum(reward * x[{i}]) AS rx_{i}" for i in range(1, D + 1)])

_STATS = f"""stats AS (
  SELECT productCode, count(*) AS observations, sum(reward) AS rewards,
         {_SUMS}
  FROM {_USED} GROUP BY productCode)"""

_XX = "[" + ", ".join(
    "[" + ", ".join(f"xx_{i}_{j}" for j in range(1, D + 1)) + "]" for i in range(1, D + 1)) + "]"
_RX = "[" + ", ".join(f"rx_{i}" for i in range(1, D + 1)) + "]"

LEARN_FROM_CLICKS = f"""WITH {_CASCADE}, {_STATS}
SELECT mm.productCode, mm.{P[0]}, mm.{P[1]},
       CASE WHEN s.productCode IS NOT NULL
            THEN [[round(mm.A[i][j] + {_XX}[i][j], 6) FOR j IN range(1, {D + 1})] FOR i IN range(1, {D + 1})]
            ELSE [[round(v, 6) FOR v IN r] FOR r IN mm.A] END AS A_I,
       CASE WHEN s.productCode IS NOT NULL
            THEN [round(mm.b[i] + {_RX}[i], 6) FOR i IN range(1, {D + 1})]
            ELSE [round(v, 6) FOR v IN mm.b] END AS b_i
FROM mm LEFT JOIN stats s ON s.productCode = mm.productCode"""

GRAM_UPDATES = f"""WITH {_CASCADE}, {_STATS}
SELECT s.productCode, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       round(mm.A[i][j] + {_XX}[i][j], 6) AS value
FROM stats s JOIN mm ON mm.productCode = s.productCode, range(1, {D + 1}) ti(i), range(1, {D + 1}) tj(j)"""

REWARD_VECTOR_UPDATES = f"""WITH {_CASCADE}, {_STATS}
SELECT s.productCode, CAST(i AS INTEGER) AS i, round(mm.b[i] + {_RX}[i], 6) AS value
FROM stats s JOIN mm ON mm.productCode = s.productCode, range(1, {D + 1}) ti(i)"""

MODEL_SUFFICIENT_STATS = f"""WITH {_CASCADE}, {_STATS}
SELECT productCode, observations, rewards,
       [[round({_XX}[i][j], 6) FOR j IN range(1, {D + 1})] FOR i IN range(1, {D + 1})] AS xx,
       [round({_RX}[i], 6) FOR i IN range(1, {D + 1})] AS rx
FROM stats"""

OBSERVATION_MODEL_UPDATES = f"""WITH {_CASCADE}
SELECT event_id, position, productCode,
       [[round(A[i][j] + x[i] * x[j], 6) FOR j IN range(1, {D + 1})] FOR i IN range(1, {D + 1})] AS A_new,
       [round(b[i] + reward * x[i], 6) FOR i IN range(1, {D + 1})] AS b_new
FROM {_USED}"""

REWARD_COUNTS = f"""WITH {_CASCADE}
SELECT CAST(reward AS INTEGER) AS reward, count(*) AS count FROM {_USED} GROUP BY reward"""

CLICK_THROUGH_RATE = f"""WITH {_CASCADE}
SELECT 100.0 * sum(reward) / nullif(count(*), 0) AS ctr FROM {_USED}"""

UPDATE_STATISTICS = f"""WITH {_CASCADE}
SELECT count(DISTINCT productCode) AS products_updated, count(*) AS total_interactions,
       coalesce(sum(reward), 0) AS positive_rewards FROM {_USED}"""

ORACLES = {
    "product_theta": PRODUCT_THETA,
    "model_inverse": MODEL_INVERSE,
    "candidate_scores": CANDIDATE_SCORES,
    "rank_by_ucb": RANK_BY_UCB,
    "top_k_recommendations": TOP_K_RECOMMENDATIONS,
    "exploit_only_rerank": EXPLOIT_ONLY_RERANK,
    "rerank_all_users": RERANK_ALL_USERS,
    "rerank_active_users": RERANK_ACTIVE_USERS,
    "cold_start_rerank": COLD_START_RERANK,
    "learn_from_clicks": LEARN_FROM_CLICKS,
    "gram_updates": GRAM_UPDATES,
    "reward_vector_updates": REWARD_VECTOR_UPDATES,
    "model_sufficient_stats": MODEL_SUFFICIENT_STATS,
    "observation_model_updates": OBSERVATION_MODEL_UPDATES,
}
