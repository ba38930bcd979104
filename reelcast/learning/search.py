"""Hyperparameter search over a discrete space to minimize cross-validated loss."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from operator import itemgetter
from statistics import fmean
from typing import Any

from reelcast.runtime import SEED, create_local_dataframe, map_concurrently
from reelcast.sources.workspace import Workspace

SearchSpace = Mapping[str, Sequence[Any]]
Hyperparams = dict[str, Any]

MAX_CONCURRENT_TRIALS = 2
TOP_TRIAL_FRACTION = 0.25
PROPOSAL_SAMPLES = 24


@dataclass(frozen=True)
class Trial:
    """An evaluated candidate. `findings` holds any additional results from scoring."""

    number: int
    settings: Hyperparams
    fold_losses: list[float]
    findings: dict[str, Any] = field(default_factory=dict)

    @property
    def loss(self) -> float | None:
        """The unweighted mean of the fold losses, or None if the trial failed."""
        return (
            fmean(self.fold_losses)
            if self.fold_losses and all(map(math.isfinite, self.fold_losses))
            else None
        )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest loss, choosing the earliest on a tie or if all failed."""
    return min(trials, key=_trial_sort_key)


def grid_candidates(space: SearchSpace) -> list[Hyperparams]:
    """Return the full parameter grid, with the last parameter varying fastest."""
    return [
        dict(zip(space, values, strict=True))
        for values in itertools.product(*space.values())
    ]


def random_candidates(
    space: SearchSpace, count: int, seed: int = SEED
) -> list[Hyperparams]:
    """Sample candidates without replacement. For a given seed, a smaller sample is a prefix of a larger one."""
    rng, sampled = random.Random(seed), {}
    while len(sampled) < min(count, math.prod(map(len, space.values()))):
        indices = tuple(rng.randrange(len(choices)) for choices in space.values())
        sampled[indices] = {
            name: space[name][index] for name, index in zip(space, indices, strict=True)
        }
    return list(sampled.values())


def propose_candidate(
    space: SearchSpace,
    history: Sequence[Trial],
    seen: Sequence[Hyperparams],
    rng: random.Random,
) -> Hyperparams:
    """Propose a candidate that resembles the best trials more than the rest.

    This is the Parzen estimator of Bergstra et al. (2011) for categorical parameters: sample from the
    smoothed frequencies of the top trials, and return the sample with the highest likelihood ratio
    against the other trials. Candidates in `seen` are avoided where possible.
    """
    ranked = sorted(history, key=_trial_sort_key)
    n_top = math.ceil(TOP_TRIAL_FRACTION * len(ranked))
    top_freqs = _smoothed_frequencies(space, ranked[:n_top])
    other_freqs = _smoothed_frequencies(space, ranked[n_top:])
    samples = [
        {
            name: rng.choices(list(freqs), list(freqs.values()))[0]
            for name, freqs in top_freqs.items()
        }
        for _ in range(PROPOSAL_SAMPLES)
    ]

    def score_proposal(params: Hyperparams) -> tuple[bool, float]:
        likelihood_ratio = math.prod(
            top_freqs[name][value] / other_freqs[name][value]
            for name, value in params.items()
        )
        return params not in seen, likelihood_ratio

    return max(samples, key=score_proposal)


@dataclass(frozen=True)
class StagedParam:
    """A hyperparameter (`setting`) whose smaller values are intermediate stages of a fit, such as the number of trees.

    `score` takes the parameters with the largest value and the list of values to evaluate. It returns
    the fold losses for each value.
    """

    setting: str
    score: Callable[[Hyperparams, list], list[list[float]]]


def group_by_shared_fit(
    candidates: Mapping[int, Hyperparams], param_name: str
) -> list[dict[int, Hyperparams]]:
    """Group numbered candidates that differ only in `param_name`."""
    groups = defaultdict(dict)
    for number, params in candidates.items():
        groups[json.dumps(params | {param_name: None}, sort_keys=True)][number] = params
    return list(groups.values())


@dataclass(frozen=True)
class HyperparamSearch:
    """Evaluates candidates and saves the trial history to a workspace.

    `score` maps hyperparameters to fold losses, or to a `(fold_losses, findings)` tuple. `terms` records
    any other configuration the losses depend on, such as the number of folds, so that a resumed search
    can't mix trials that aren't comparable. With `stages`, candidates that differ only in the staged
    parameter share their fits.
    """

    space: SearchSpace
    score: Callable[[Hyperparams], Any]
    workspace: Workspace
    terms: dict[str, Any] = field(default_factory=dict)
    seed: int = SEED
    stages: StagedParam | None = None

    def random(self, n_trials: int) -> list[Trial]:
        """Run a random search, saving each trial on completion so that a rerun can resume."""
        return self._finish(
            self._resumable(random_candidates(self.space, n_trials, self.seed), first=0)
        )

    def in_order(self) -> list[Trial]:
        """Run a sequential grid search, for a `score` that warm-starts from the previous candidate. Resumes like `random`."""
        return self._finish(
            [
                self._resumable([params], first=number)[0]
                for number, params in enumerate(grid_candidates(self.space))
            ]
        )

    def at_every_stage(self, n_samples: int) -> list[Trial]:
        """Sample the non-staged parameters and evaluate each sample at every staged value, without extra fits."""
        name = self.stages.setting
        values = sorted(set(self.space[self.stages.setting]))
        samples = random_candidates(
            {**self.space, name: values[-1:]}, n_samples, self.seed
        )
        return self._finish(
            self._resumable(
                [sample | {name: value} for sample in samples for value in values],
                first=0,
            )
        )

    def adaptive(self, n_trials: int, n_random: int) -> list[Trial]:
        """Run `n_random` random trials, then choose the rest from the trial history with `propose_candidate`."""
        trials = self._resumable(
            random_candidates(self.space, min(n_random, n_trials), self.seed), first=0
        )
        while len(trials) < n_trials:
            seen = [trial.settings for trial in trials]
            for number in range(
                len(trials), min(len(trials) + MAX_CONCURRENT_TRIALS, n_trials)
            ):
                seen.append(
                    propose_candidate(
                        self.space, trials, seen, random.Random(f"{self.seed}/{number}")
                    )
                )
            trials += self._resumable(seen[len(trials) :], first=len(trials))
        return self._finish(trials)

    def sweep(self, candidates: Sequence[Hyperparams]) -> list[Trial]:
        """Evaluate candidates that are cheaper to recompute than to save individually."""
        return self._finish(
            [self._run(number, params) for number, params in enumerate(candidates)]
        )

    def _run(self, number: int, params: Hyperparams) -> Trial:
        result = self.score(params)
        return Trial(
            number, params, *(result if isinstance(result, tuple) else (result,))
        )

    def _run_together(self, group: Mapping[int, Hyperparams]) -> None:
        if len(group) == 1:
            trials = [self._run(*candidate) for candidate in group.items()]
        else:
            get_stage = itemgetter(self.stages.setting)
            stage_losses = self.stages.score(
                max(group.values(), key=get_stage), list(map(get_stage, group.values()))
            )
            trials = [
                Trial(*candidate, fold_losses)
                for candidate, fold_losses in zip(
                    group.items(), stage_losses, strict=True
                )
            ]
        for trial in trials:
            self.workspace.save(
                f"finished/{trial.number}", asdict(trial) | {"terms": self.terms}
            )

    def _saved(self, number: int, params: Hyperparams) -> Trial | None:
        if not self.workspace.has(f"finished/{number}"):
            return None
        saved = self.workspace.load(f"finished/{number}")
        if saved.pop("terms") != self.terms or saved["settings"] != params:
            raise ValueError(
                f"{self.workspace.root} holds a search with another space, seed or terms"
            )
        return Trial(**saved)

    def _resumable(self, candidates: Sequence[Hyperparams], first: int) -> list[Trial]:
        numbered = dict(enumerate(candidates, first))
        saved_trials = {
            number: self._saved(number, params) for number, params in numbered.items()
        }
        pending = {
            number: params
            for number, params in numbered.items()
            if saved_trials[number] is None
        }
        if self.stages and self.stages.setting in self.space:
            groups = group_by_shared_fit(pending, self.stages.setting)
        else:
            groups = [{number: params} for number, params in pending.items()]
        map_concurrently(
            self.workspace.spark, self._run_together, groups, MAX_CONCURRENT_TRIALS
        )
        return [
            saved_trials[number] or self._saved(number, params)
            for number, params in numbered.items()
        ]

    def _finish(self, trials: list[Trial]) -> list[Trial]:
        rows = [
            (
                t.number,
                {name: json.dumps(value) for name, value in t.settings.items()},
                t.fold_losses,
                t.loss,
            )
            for t in trials
        ]
        schema = "trial int, settings map<string,string>, fold_losses array<double>, loss double"
        self.workspace.write(
            "trials", create_local_dataframe(self.workspace.spark, rows, schema)
        )
        self.workspace.save("space", dict(self.space))
        self.workspace.save("best", asdict(best_trial(trials)))
        return trials


def _trial_sort_key(trial: Trial) -> tuple[float, int]:
    return math.inf if trial.loss is None else trial.loss, trial.number


def _smoothed_frequencies(
    space: SearchSpace, trials: Sequence[Trial]
) -> dict[str, dict[Any, float]]:
    """Return each choice's relative frequency, smoothed by a uniform prior with the weight of one trial."""
    counts = {name: Counter(trial.settings[name] for trial in trials) for name in space}
    return {
        name: {
            choice: (counts[name][choice] + 1 / len(choices)) / (len(trials) + 1)
            for choice in choices
        }
        for name, choices in space.items()
    }
