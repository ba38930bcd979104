"""Brute-force reference implementations of the jobs, used to verify the library independently."""

from __future__ import annotations

import ast
import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import product
from statistics import mean

import numpy as np

from reelcast.sources.tables import LABELLED_FILM_FIELDS

# Column name -> (item key, count feature name, top-N item limit).
LIST_COLUMNS = {
    "genres": ("name", "genres_num", None),
    "production_countries": ("iso_3166_1", "countries_num", 20),
    "spoken_languages": ("iso_639_1", "languages_num", 20),
    "production_companies": ("name", "companies_num", 35),
    "keywords": ("name", "keywords_num", 35),
    "cast_list": ("name", "cast_num", 40),
    "crew_list": ("name", "crew_num", 40),
}
NUMERIC_COLUMNS = ["budget", "popularity", "runtime"]
RATING_COLUMNS = ["popularity2", "rating", "total_votes"]
FLAG_COLUMNS = ["belongs_to_collection", "homepage", "tagline"]
TEXT_COLUMNS = ["title", "original_title", "tagline", "overview"]
LIGHT_LOG_COLUMNS = ["budget", "popularity", "popularity2"]
EXTRA_LOG_COLUMNS = "total_votes genres_num keywords_num cast_num crew_num len_title len_original_title len_tagline words_tagline"
PLAIN_LOG_COLUMNS = (
    "countries_num languages_num companies_num words_title words_original_title"
)


def number(value) -> float | None:
    return float(value) if value is not None and math.isfinite(value) else None


@cache
def records(text: str | None) -> list[dict] | None:
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError, TypeError):
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(record, dict) for record in value)
        else None
    )


def items(film: dict, column: str) -> list[str]:
    values = (
        record.get(LIST_COLUMNS[column][0]) for record in records(film[column]) or []
    )
    return [item for item in values if item is not None]


def parse_date(text: str | None, allow_year_first: bool = False) -> date | None:
    if match := re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})", text or ""
    ):
        month, day, year = map(int, match.groups())
        year += 0 if len(match[3]) == 4 else 2000 if year < 20 else 1900
    elif allow_year_first and (
        match := re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", text or "")
    ):
        year, month, day = map(int, match.groups())
    else:
        return None
    try:
        return date(year, month, day) if year > 1000 else None
    except ValueError:
        return None


def join_films_with_ratings(tables: dict, *splits: str) -> list[dict]:
    films = []
    for split in splits or ("train", "test"):
        ratings_by_id = defaultdict(set)
        for row in tables[f"ratings_{split}"]:
            ratings_by_id[row["imdb_id"]].add(
                tuple(number(row[name]) for name in RATING_COLUMNS)
            )
        unambiguous = {
            key: rows.pop()
            for key, rows in ratings_by_id.items()
            if key is not None and len(rows) == 1
        }
        for film in tables[f"films_{split}"]:
            measures = dict(
                zip(
                    RATING_COLUMNS,
                    unambiguous.get(film["imdb_id"], [None] * 3),
                    strict=True,
                )
            )
            films.append({"split": split, "revenue": None, **film, **measures})
    return films


def has_label(film: dict) -> bool:
    return film["revenue"] is not None and film["revenue"] >= 0


def features(
    recipe: str, fit_films: list[dict], films: list[dict]
) -> list[dict[str, float]]:
    """Fit the recipe on `fit_films` and return the nonzero scaled features of each film in `films`."""
    with_ratings = recipe.startswith("log_")
    with_counts = recipe not in ("basic", "all_items")
    measures = NUMERIC_COLUMNS + RATING_COLUMNS * with_ratings
    fill_values = {}
    for name in measures:
        values = [
            number(film[name]) for film in fit_films if number(film[name]) is not None
        ]
        fill_values[name] = mean(values) if values else None
    for name in ["original_language", "release_date", *LIST_COLUMNS]:
        counts = Counter(film[name] for film in fit_films if film[name] is not None)
        fill_values[name] = min(
            ((-n, text) for text, n in counts.items()), default=(0, None)
        )[1]

    def impute(film: dict) -> dict:
        film = film | {name: number(film[name]) for name in measures}
        return film | {
            name: value for name, value in fill_values.items() if film[name] is None
        }

    vocab = {}
    for i, (column, (_, _, top_n)) in enumerate(LIST_COLUMNS.items()):
        counts = Counter(
            item for film in fit_films for item in items(impute(film), column)
        )
        limit = top_n if with_ratings else None if i < 3 or recipe == "all_items" else 0
        vocab[column] = {
            item for _, item in sorted((-n, item) for item, n in counts.items())[:limit]
        }

    def extract_features(film: dict) -> tuple[dict, set]:
        film = impute(film)
        numeric = {name: film[name] for name in measures}
        flags = ["belongs_to_collection", "homepage", "imdb_id", "poster_path"]
        flags += TEXT_COLUMNS * (not with_counts) + ["status"] * with_ratings
        one_hot = {
            f"{name}={'null' if film[name] is None else 'not null'}" for name in flags
        }
        one_hot |= {
            f"{column}={item}"
            for column in LIST_COLUMNS
            for item in vocab[column] & set(items(film, column))
        }
        if film["original_language"] is not None:
            one_hot.add(f"original_language={film['original_language']}")
        if not with_ratings:
            one_hot.add(
                f"status={'null' if film['status'] is None else film['status']}"
            )
        day = parse_date(film["release_date"], recipe == "all_items")
        if not with_counts:
            year = day and (
                day.year
                if recipe == "all_items"
                else film["release_date"].split("/")[2]
            )
            return numeric, one_hot | (
                {f"release_year={year}", f"release_month={day.month}"} if day else set()
            )
        parts = day and [
            day.year,
            day.weekday(),
            day.month,
            day.isocalendar().week,
            day.day,
            (day.month + 2) // 3,
        ]
        for i, name in enumerate(
            ["year", "weekday", "month", "weekofyear", "day", "quarter"]
        ):
            numeric[f"release_date_{name}"] = parts and parts[i]
        numeric |= {
            count_col: len(records(film[column]) or [])
            for column, (_, count_col, _) in LIST_COLUMNS.items()
        }
        for name in TEXT_COLUMNS:
            text = film[name] or ""
            words = (
                len(text.split(" ")) * bool(text)
                if recipe == "log_light"
                else len(text) + 3 * text.count(" ") + 4
            )
            numeric |= {f"len_{name}": len(text), f"words_{name}": words}
        log_offsets = dict.fromkeys(LIGHT_LOG_COLUMNS, 1)
        if recipe != "log_light":
            log_offsets |= dict.fromkeys(EXTRA_LOG_COLUMNS.split(), 1) | dict.fromkeys(
                PLAIN_LOG_COLUMNS.split(), 0
            )
        for name in log_offsets.keys() & numeric.keys():
            in_log_domain = (
                numeric[name] is not None and numeric[name] + log_offsets[name] > 0
            )
            numeric[name] = (
                math.log(numeric[name] + log_offsets[name]) if in_log_domain else None
            )
        return numeric, one_hot

    one_hot_counts, values = Counter(), defaultdict(list)
    for numeric, one_hot in map(extract_features, fit_films):
        one_hot_counts.update(one_hot)
        for name, value in numeric.items():
            values[name] += [value] * (value is not None)
    ranges = {
        name: (min(observed), max(observed))
        for name, observed in values.items()
        if len(set(observed)) > 1
    }
    encoded = []
    for numeric, one_hot in map(extract_features, films):
        scaled = {
            name: (numeric[name] - low) / (high - low)
            for name, (low, high) in ranges.items()
            if numeric[name] not in (None, low)
        }
        encoded.append(
            scaled
            | {
                name: 1.0
                for name in one_hot
                if 0 < one_hot_counts[name] < len(fit_films)
            }
        )
    return encoded


def entries(
    recipe: str, fit_films: list[dict], films: list[dict], keys=("split", "id")
) -> list[tuple]:
    """Return the output of `features` in long format, as (*keys, feature, value) rows."""
    encoded = zip(films, features(recipe, fit_films, films), strict=True)
    return [
        (*map(film.get, keys), name, value)
        for film, vector in encoded
        for name, value in vector.items()
    ]


def build_feature_matrix(
    tables: dict, recipe: str
) -> tuple[list[dict], list[str], np.ndarray]:
    """Return all films sorted by id, the sorted feature names, and the dense feature matrix."""
    films = sorted(join_films_with_ratings(tables), key=lambda film: film["id"])
    encoded = features(recipe, films, films)
    names = sorted({name for film in encoded for name in film})
    return (
        films,
        names,
        np.array([[film.get(name, 0.0) for name in names] for film in encoded]),
    )


class BaselineFeatures:
    """Baseline feature set for the linear jobs, with the labelled films sorted by id."""

    def __init__(
        self,
        train: list[dict],
        measures=NUMERIC_COLUMNS,
        flags=FLAG_COLUMNS,
        genres=True,
    ):
        self.films = sorted(filter(has_label, train), key=lambda film: film["id"])
        self.flags = flags
        self.means = {
            name: mean([film[name] for film in train if self._valid(film[name])] or [0])
            for name in measures
        }
        self.genres = (
            sorted({item for film in self.films for item in items(film, "genres")})
            if genres
            else []
        )
        self.names = [*measures, *flags, *[f"genres={item}" for item in self.genres]]
        self.x = self.encode(self.films)
        self.revenue = np.array([float(film["revenue"]) for film in self.films])
        self.y = np.log1p(self.revenue)

    @staticmethod
    def _valid(value) -> bool:
        return number(value) is not None and value >= 0

    def encode(self, films: list[dict]) -> np.ndarray:
        return np.array(
            [
                [
                    math.log1p(film[name] if self._valid(film[name]) else fill)
                    for name, fill in self.means.items()
                ]
                + [film[name] is not None for name in self.flags]
                + [item in items(film, "genres") for item in self.genres]
                for film in films
            ]
        )

    def predict_revenue(self, films: list[dict]) -> list[float]:
        weights, intercept = fit_least_squares(self.x, self.y)
        return np.expm1(self.encode(films) @ weights + intercept).tolist()


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def lasso(
    x, y, alpha, fit_intercept=True, normalize=False, positive=False
) -> tuple[np.ndarray, float]:
    """Fit a lasso model by coordinate descent."""
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if fit_intercept else (np.zeros(x.shape[1]), 0.0)
    )
    gram = (x - x_mean).T @ (x - x_mean) / len(y)
    neg_gradient = (x - x_mean).T @ (y - y_mean) / len(y)
    diag = np.diag(gram)
    penalty = alpha * (
        np.sqrt(diag * len(y)) if normalize and fit_intercept else np.ones(len(diag))
    )
    weights, max_delta = np.zeros(len(diag)), 1.0
    while max_delta > 1e-10:
        max_delta = 0.0
        for j in np.flatnonzero(
            (diag > 1e-20) & ((weights != 0) | (np.abs(neg_gradient) > penalty))
        ):
            rho = neg_gradient[j] + diag[j] * weights[j]
            delta = (
                max(rho - penalty[j], 0) + (0 if positive else min(rho + penalty[j], 0))
            ) / diag[j] - weights[j]
            weights[j] += delta
            neg_gradient -= gram[j] * delta
            max_delta = max(max_delta, abs(delta))
    return weights, y_mean - x_mean @ weights


def small_lasso(
    x, y, alpha, fit_intercept, normalize, positive
) -> tuple[np.ndarray, float]:
    """Fit a lasso model by enumerating all sign patterns; intended for a few strongly correlated features."""
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if fit_intercept else (np.zeros(x.shape[1]), 0.0)
    )
    gram = (x - x_mean).T @ (x - x_mean) / len(y)
    xty = (x - x_mean).T @ (y - y_mean) / len(y)
    penalty = alpha * (
        np.sqrt(np.diag(gram) * len(y))
        if normalize and fit_intercept
        else np.ones(len(xty))
    )
    signs = np.array(list(product([0, 1] if positive else [0, 1, -1], repeat=len(xty))))
    active = signs != 0
    systems = np.where(active[:, :, None] & active[:, None, :], gram, np.eye(len(xty)))
    coefs = np.linalg.solve(systems, ((xty - penalty * signs) * active)[:, :, None])[
        :, :, 0
    ]
    coefs = coefs[(np.sign(coefs) == signs).all(axis=1)]
    weights = coefs[
        np.argmin(
            (coefs @ gram * coefs).sum(axis=1) / 2
            - coefs @ xty
            + np.abs(coefs) @ penalty
        )
    ]
    return weights, y_mean - x_mean @ weights


def logistic(x, y, penalty="l2", c=1.0, balanced=False) -> tuple[np.ndarray, float]:
    """Fit logistic regression by accelerated proximal gradient descent on standardised features."""
    sample_weight = (
        np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        if balanced
        else np.ones(len(y))
    )
    x_mean = x.mean(axis=0)
    scale = np.maximum(x.std(axis=0), 0.05)
    z = np.column_stack([(x - x_mean) / scale, np.ones(len(y))])
    penalty_factor = np.append(1 / scale, 0.0)
    step_size = 4 / np.linalg.norm(z * np.sqrt(sample_weight)[:, None], 2) ** 2
    weights = lookahead = np.zeros(z.shape[1])
    for _ in range(50_000):
        updated = lookahead - step_size * z.T @ (
            sample_weight * (1 / (1 + np.exp(-z @ lookahead)) - y)
        )
        if penalty == "l1":
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalty_factor / c, 0
            )
        else:
            updated /= 1 + step_size * penalty_factor**2 / c
        if np.abs(updated - lookahead).max() < 1e-13:
            break
        weights, lookahead = updated, updated + 0.9 * (updated - weights)
    return weights[:-1] / scale, weights[-1] - x_mean @ (weights[:-1] / scale)


def contiguous_fold_masks(n: int, k: int) -> list[np.ndarray]:
    return [np.isin(np.arange(n), fold) for fold in np.array_split(np.arange(n), k)]


def cv_mse(x: np.ndarray, y: np.ndarray, fit, k: int = 10, **settings) -> float:
    errors = []
    for held_out in contiguous_fold_masks(len(y), k):
        weights, intercept = fit(x[~held_out], y[~held_out], **settings)
        errors.append(np.mean((x[held_out] @ weights + intercept - y[held_out]) ** 2))
    return float(np.mean(errors))


def parse_delivery_file(file: dict) -> list[dict | str]:
    """Parse a delivered CSV file, returning a film or a rejection reason for each record."""
    csv.field_size_limit(2**30)
    codec = (
        file["code_page"] if file["code_page"] in ("gbk", "windows-1252") else "utf-8"
    )
    text = file["csv_bytes"].decode(codec, "replace").removeprefix("\ufeff")
    header, *rows = [
        cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
    ] or [[]]
    return [
        _validate_record(header, cells) if len(cells) == len(header) else "bad_width"
        for cells in rows
    ]


def _validate_record(header: list[str], cells: list[str]) -> dict | str:
    film = {"split": "train" if "revenue" in header else "test"} | dict.fromkeys(
        LABELLED_FILM_FIELDS
    )
    for name, cell in zip(header, cells, strict=True):
        if cell in ("", "#N/A", "N/A", "NA", "NULL", "null", "NaN", "nan"):
            continue
        if name in ("id", "budget", "revenue"):
            if not re.fullmatch("-?[0-9]+", cell) or not -(2**63) <= int(cell) < 2**63:
                return "bad_value"
            film[name] = int(cell)
        elif name in ("popularity", "runtime"):
            if not re.fullmatch(
                r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", cell
            ):
                return "bad_value"
            film[name] = float(cell)
        else:
            film[name] = cell
    return "bad_value" if film["id"] is None else film
