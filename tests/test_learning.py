"""Tests for model invariants on edge-case rows and model quality on the sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from filmkin.plans import learning
from tests.support import (
    run_reference_query,
    write_films_with_plots,
    names_json,
    rows_of,
    write_tables,
)


def films_with_terms(data_dir):
    return {row[:2] for row in rows_of(run_reference_query(data_dir, "tfidf_smooth"))}


def primary_genres(data_dir):
    films = run_reference_query(data_dir, "normalized_catalog").to_pylist()
    return {(f["id"], f["movie_id"]): (f["genres"] or [None])[0] for f in films}


def same_label_probability(labels):
    return sum((n / len(labels)) ** 2 for n in Counter(labels).values())


def roc_auc(scores, labels):
    difference = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return np.mean(np.sign(difference) + 1) / 2


def test_genre_classifier_meets_minimum_holdout_accuracy(spark, sample_dir):
    films = learning.genre_classifier(spark, sample_dir).collect()
    is_correct = [
        film.genre == film.predicted_genre for film in films if film.subset == "test"
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.75


def test_genre_classifier_fits_on_training_rows_only(spark, tmp_path):
    movies = [
        (1, "", "rocket orbit", names_json(" ", "Science Fiction")),
        (1, "", "rocket orbit", names_json(" ", "Science Fiction")),
        (2, "", "wedding tears", names_json("Drama")),
        (3, "", "funeral tears", names_json("DRAMA", "Crime")),
        (-5, "", "Orbit, rocket!", names_json("Western")),
        (6, "", "Orbit, rocket!", "[{"),
        (7, None, "", None),
        (8, "", None, names_json("Drama")),
    ]
    assert rows_of(
        learning.genre_classifier(spark, write_tables(tmp_path, movies=movies))
    ) == [
        (-5, "test", "western", "sciencefiction"),
        (1, "train", "sciencefiction", "sciencefiction"),
        (2, "train", "drama", "drama"),
        (3, "train", "drama", "drama"),
        (6, "unlabeled", None, "sciencefiction"),
        (7, "unlabeled", None, "drama"),
    ]


def test_predicted_genre_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, movies=[(5, "", "rocket", names_json("Drama"))])
    assert rows_of(learning.genre_classifier(spark, data_dir)) == [
        (5, "test", "drama", None)
    ]


def test_factor_count_is_capped_at_matrix_rank(spark, tmp_path):
    data_dir = write_films_with_plots(
        tmp_path, ["red", "blue", "red blue", "Blue red", "green", ""]
    )
    coordinates = defaultdict(list)
    for id_, _, _, coordinate in rows_of(learning.latent_plot_vectors(spark, data_dir)):
        coordinates[id_].append(coordinate)
    matrix = np.array(list(coordinates.values()))
    assert matrix.shape == (5, 3) and matrix[2] == pytest.approx(matrix[3])
    assert (matrix**2).sum(axis=1) == pytest.approx(1)


def test_distinct_terms_do_not_collide_in_latent_factors(spark, tmp_path):
    data_dir = write_films_with_plots(tmp_path, ["w1503", "w1545", "other"])
    rows = rows_of(learning.latent_plot_vectors(spark, data_dir))
    assert len(rows) == 9 and sum(row[3] ** 2 for row in rows) == pytest.approx(3)


def test_topic_mixtures_sum_to_one_and_correlate_with_genres(spark, sample_dir):
    mixtures = defaultdict(list)
    words_by_topic = defaultdict(set)
    for *key, topic_id, weight, top_words in rows_of(
        learning.plot_topics(spark, sample_dir)
    ):
        mixtures[tuple(key)].append(weight)
        words_by_topic[topic_id].add(top_words)
    assert [sum(weights) for weights in mixtures.values()] == pytest.approx(
        [1] * len(mixtures)
    )
    assert [len(variants) for variants in words_by_topic.values()] == [1] * 20
    assert len(set.union(*words_by_topic.values())) == 20

    genres = primary_genres(sample_dir)
    assert set(mixtures) == films_with_terms(sample_dir)
    dominant_topics = {key: np.argmax(weights) for key, weights in mixtures.items()}
    joint_probability = same_label_probability(
        [(topic, genres[key]) for key, topic in dominant_topics.items()]
    )
    assert joint_probability / same_label_probability(
        list(dominant_topics.values())
    ) > 1.5 * same_label_probability(list(genres.values()))


def test_word_embedding_neighbors_share_genres_well_above_chance(spark, sample_dir):
    genres = primary_genres(sample_dir)
    recommendations = rows_of(learning.recommend_word_embeddings(spark, sample_dir))
    assert Counter(row[:2] for row in recommendations) == dict.fromkeys(
        films_with_terms(sample_dir), 10
    )
    assert all(row[:2] != row[3:5] for row in recommendations)
    genre_match_rate = np.mean(
        [genres[row[:2]] == genres[row[3:5]] for row in recommendations]
    )
    assert genre_match_rate > 2 * same_label_probability(list(genres.values()))


@pytest.mark.parametrize(
    ("job", "plots", "n_rows"),
    [
        (learning.plot_clusters, ["lone word"], 1),
        (learning.plot_topics, ["lone word"], 20),
        (learning.plot_topics, ["", "?"], 0),
        (learning.recommend_word_embeddings, ["lone word", "word alone", ""], 2),
    ],
)
def test_models_handle_minimal_or_empty_text(spark, tmp_path, job, plots, n_rows):
    assert job(spark, write_films_with_plots(tmp_path, plots)).count() == n_rows
