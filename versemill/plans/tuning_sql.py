"""DuckDB reference SQL for the hyperparameter tuning queries."""

_CONFIDENCE_CTE = """
confident AS (
    SELECT grid_index, probability[prediction::INT + 1] AS confidence, prediction = label AS is_right
    FROM fold_scores WHERE confidence IS NOT NULL
)"""

_CLASS_SCORES_CTE = """
class_scores AS (
    SELECT entries.*, genre FROM (
        SELECT *, unnest(probability) AS score, (generate_subscripts(probability, 1) - 1)::INT AS class_index
        FROM fold_scores
    ) entries JOIN genre_labels ON class_index = genre_labels.label
)"""

_CLASSES = "unnest((SELECT list(genre_labels) FROM genre_labels))"

FOLD_ACCURACY_SQL = """
SELECT grid_index, fold, count(*) AS scored, count(*) FILTER (prediction = label) AS correct,
    correct / scored AS accuracy
FROM fold_scores GROUP BY grid_index, fold
"""

BEST_SETTING_SQL = f"""
SELECT grid_index, avg(accuracy) AS avg_metric, count(*)::INT AS folds, min(accuracy) AS worst_fold,
    max(accuracy) AS best_fold
FROM ({FOLD_ACCURACY_SQL}) GROUP BY grid_index ORDER BY round(avg_metric, 12) DESC, grid_index LIMIT 1
"""

SETTING_COMPARISON_SQL = """
WITH verdicts AS (SELECT *, prediction = label AS is_right FROM fold_scores)
SELECT a.grid_index AS grid_a, b.grid_index AS grid_b, count(*) AS texts,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg((a.prediction = b.prediction)::INT) AS agreement
FROM verdicts a JOIN verdicts b ON a.text_id = b.text_id AND a.grid_index < b.grid_index GROUP BY grid_a, grid_b
"""

CONFUSION_MATRIX_SQL = f"""
SELECT grid_index, actual.genre AS true_genre, guess.genre AS predicted_genre,
    count(*) FILTER (label = actual.label AND prediction = guess.label) AS texts,
    texts / nullif(count(*) FILTER (label = actual.label), 0) AS share
FROM (SELECT *, {_CLASSES} AS guess FROM (SELECT *, {_CLASSES} AS actual FROM fold_scores))
GROUP BY grid_index, true_genre, predicted_genre
"""

PRECISION_RECALL_SQL = f"""
SELECT grid_index, class.genre AS genre, count(*) FILTER (label = class.label) AS actual,
    count(*) FILTER (prediction = class.label) AS predicted,
    count(*) FILTER (label = class.label AND prediction = label) AS hits,
    hits / nullif(predicted, 0) AS precision_score, hits / nullif(actual, 0) AS recall_score,
    2 * hits / nullif(actual + predicted, 0) AS f1_score
FROM (SELECT *, {_CLASSES} AS class FROM fold_scores) GROUP BY grid_index, genre
"""

ROC_AUC_SQL = f"""
WITH {_CLASS_SCORES_CTE},
ranked AS (
    SELECT grid_index, genre, label = class_index AS positive,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM class_scores WINDOW by_score AS (PARTITION BY grid_index, genre ORDER BY score)
)
SELECT grid_index, genre, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY grid_index, genre
"""

THRESHOLD_EFFECTS_SQL = f"""
WITH {_CONFIDENCE_CTE}
SELECT grid_index, threshold_pct, count(*) FILTER (confidence >= threshold_pct / 100) AS answered,
    count(*) FILTER (confidence >= threshold_pct / 100 AND is_right) AS correct,
    answered / count(*) AS coverage, correct / nullif(answered, 0) AS accuracy
FROM (SELECT *, unnest(range(0, 100, 5))::INT AS threshold_pct FROM confident) GROUP BY grid_index, threshold_pct
"""

CALIBRATION_SQL = f"""
WITH {_CONFIDENCE_CTE},
bands AS (
    SELECT grid_index, least(floor(10 * confidence), 9)::INT AS band, count(*) AS texts,
        avg(confidence) AS mean_confidence, avg(is_right::INT) AS accuracy
    FROM confident GROUP BY grid_index, band
)
SELECT *, sum(texts * abs(mean_confidence - accuracy)) OVER setting / sum(texts) OVER setting AS calibration_error
FROM bands WINDOW setting AS (PARTITION BY grid_index)
"""

DECODED_PREDICTIONS_SQL = f"""
WITH {_CLASS_SCORES_CTE},
maps AS (SELECT score_id, map_from_entries(list((genre, score))) AS named FROM class_scores GROUP BY score_id)
SELECT score_id, genre AS predicted_genre, coalesce(named, MAP {{}}) AS probabilities,
    round(100 * named[genre], 2) AS confidence, printf('%.2f%%', confidence) AS confidence_text
FROM fold_scores LEFT JOIN maps USING (score_id) LEFT JOIN genre_labels ON prediction = genre_labels.label
"""

CHART_DATA_SQL = f"""
WITH {_CLASS_SCORES_CTE}
SELECT score_id, class_index, genre, round(100 * score, 2) AS percent FROM class_scores
"""
