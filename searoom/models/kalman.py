"""Constant-velocity Kalman filter and Rauch-Tung-Striebel smoother, vectorized across tracks.

Planar positions and velocities are complex numbers, and NaN marks a missing measurement.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Reject positions more than this many standard deviations off, with a cap on consecutive rejections.
GATE_SIGMAS = 6.0
MAX_CONSECUTIVE_REJECTIONS = 3
# Treat a larger velocity innovation as a manoeuvre, which the filter must follow without lag.
MANOEUVRE_SIGMAS = 4.0
# Variances of the uninformative prior, in m^2 and m^2/s^2.
UNKNOWN_POSITION, UNKNOWN_VELOCITY = 1e8, 100.0


class NoiseModel(NamedTuple):
    """Per-axis measurement standard deviations and the process noise of a steady vessel."""

    position_m: float = 5.0
    velocity_m_per_s: float = 0.1
    wander_m2_per_s3: float = 2e-5


class StateEstimate(NamedTuple):
    """Positions `x` and velocities `v`, with covariance `xx`, `xv`, `vv` shared by both axes."""

    x: np.ndarray
    v: np.ndarray
    xx: np.ndarray
    xv: np.ndarray
    vv: np.ndarray

    @classmethod
    def unknown(cls, size: int) -> StateEstimate:
        """Create `size` states initialized to the uninformative prior."""
        values = (0j, 0j, UNKNOWN_POSITION, 0.0, UNKNOWN_VELOCITY)
        return cls(*(np.full(size, value) for value in values))

    def at(self, indices: np.ndarray) -> StateEstimate:
        """Return the states at `indices`."""
        return StateEstimate(*(values[indices] for values in self))

    def put(self, indices: np.ndarray, states: StateEstimate) -> None:
        """Overwrite the states at `indices` in place."""
        for values, new_values in zip(self, states):
            values[indices] = new_values

    def after(self, dt: np.ndarray, process_var: np.ndarray) -> StateEstimate:
        """Predict the state `dt` seconds ahead, given the variance of the velocity change."""
        x, v, xx, xv, vv = self
        xx = xx + dt * (2 * xv + dt * (vv + process_var / 3))
        return StateEstimate(
            x + v * dt, v, xx, xv + dt * (vv + process_var / 2), vv + process_var
        )

    def seen_at(
        self, position: np.ndarray, variance: float, is_measured: np.ndarray
    ) -> StateEstimate:
        """Return the state updated with a position measurement."""
        innovation = np.where(is_measured, position - self.x, 0)
        return self._updated(
            innovation, is_measured / (self.xx + variance), self.xx, self.xv
        )

    def seen_moving(
        self, velocity: np.ndarray, variance: float, is_measured: np.ndarray
    ) -> StateEstimate:
        """Return the state updated with a velocity measurement."""
        innovation = np.where(is_measured, velocity - self.v, 0)
        return self._updated(
            innovation, is_measured / (self.vv + variance), self.xv, self.vv
        )

    def in_hindsight(
        self, dt: np.ndarray, predicted: StateEstimate, smoothed: StateEstimate
    ) -> StateEstimate:
        """Apply one RTS smoothing step from the predicted and smoothed states `dt` seconds later."""
        x, v, xx, xv, vv = self
        dx, dv, dxx, dxv, dvv = (
            posterior - prior for posterior, prior in zip(smoothed, predicted)
        )
        a, b = predicted.solve(xx + dt * xv, xv)
        c, d = predicted.solve(xv + dt * vv, vv)
        return StateEstimate(
            x + a * dx + b * dv,
            v + c * dx + d * dv,
            xx + a * a * dxx + 2 * a * b * dxv + b * b * dvv,
            xv + a * c * dxx + (a * d + b * c) * dxv + b * d * dvv,
            vv + c * c * dxx + 2 * c * d * dxv + d * d * dvv,
        )

    def solve(
        self, rhs_x: np.ndarray, rhs_v: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the vector (`rhs_x`, `rhs_v`) by the inverse covariance matrix."""
        _, _, xx, xv, vv = self
        determinant = xx * vv - xv * xv
        return (rhs_x * vv - rhs_v * xv) / determinant, (
            rhs_v * xx - rhs_x * xv
        ) / determinant

    def _updated(
        self,
        innovation: np.ndarray,
        precision: np.ndarray,
        cov_x: np.ndarray,
        cov_v: np.ndarray,
    ) -> StateEstimate:
        x, v, xx, xv, vv = self
        gain_x = cov_x * precision
        gain_v = cov_v * precision
        covariance = xx - gain_x * cov_x, xv - gain_x * cov_v, vv - gain_v * cov_v
        return StateEstimate(
            x + gain_x * innovation, v + gain_v * innovation, *covariance
        )


def smooth(
    is_start: np.ndarray,
    dt: np.ndarray,
    process_vars: np.ndarray,
    positions: np.ndarray,
    velocities: np.ndarray,
    noise: NoiseModel,
) -> tuple[StateEstimate, np.ndarray]:
    """Return each point's state smoothed over its whole track, and a mask of accepted positions.

    Tracks are concatenated, and `is_start` marks the first point of each. `process_vars` is the
    variance of the velocity change over the `dt` seconds since the previous point.
    """
    position_var = noise.position_m**2
    velocity_var = noise.velocity_m_per_s**2
    predicted = StateEstimate.unknown(len(is_start))
    states = StateEstimate.unknown(len(is_start))
    is_accepted = ~np.isnan(positions)
    n_rejections = np.zeros(len(is_start), dtype=int)
    step_indices = [np.flatnonzero(is_start)]
    has_next = ~np.roll(is_start, -1)
    while (idx := step_indices[-1][has_next[step_indices[-1]]] + 1).size:
        step_indices.append(idx)

    for idx in step_indices:
        prev_idx = idx - ~is_start[idx]
        state = states.at(prev_idx)
        position = positions[idx]
        velocity = velocities[idx]
        process_var = process_vars[idx]
        innovation_sq = np.abs(velocity - state.v) ** 2
        is_manoeuvre = innovation_sq > MANOEUVRE_SIGMAS**2 * (
            state.vv + process_var + velocity_var
        )
        state = state.after(
            dt[idx], process_var + np.where(is_manoeuvre, innovation_sq, 0)
        )

        is_outlier = np.abs(position - state.x) ** 2 > GATE_SIGMAS**2 * (
            state.xx + position_var
        )
        needs_reset = is_outlier & (
            n_rejections[prev_idx] >= MAX_CONSECUTIVE_REJECTIONS
        )
        is_accepted[idx] &= needs_reset | ~is_outlier
        n_rejections[idx] = np.where(
            is_accepted[idx], 0, n_rejections[prev_idx] + is_outlier
        )
        state = state._replace(xx=state.xx + needs_reset * UNKNOWN_POSITION)

        predicted.put(idx, state)
        state = state.seen_at(position, position_var, is_accepted[idx])
        states.put(idx, state.seen_moving(velocity, velocity_var, ~np.isnan(velocity)))

    for idx in reversed(step_indices[1:]):
        next_step = dt[idx], predicted.at(idx), states.at(idx)
        states.put(idx - 1, states.at(idx - 1).in_hindsight(*next_step))
    return states, is_accepted
