"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"pool": np.zeros(2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = rng.normal(0, 0.4, (inputs, 3 * hidden))
        weights[f"{way}_state"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
        weights[f"{way}_bias"] = np.zeros(3 * hidden)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _run(gates: np.ndarray, state: np.ndarray, steps: list | None = None) -> np.ndarray:
    """Hidden states (time, batch, hidden) from the projected inputs of one direction."""
    hidden = state.shape[0]
    h = np.zeros((gates.shape[1], hidden), np.float32)
    out = np.empty((*gates.shape[:2], hidden), np.float32)
    for t, x in enumerate(gates):
        s = h @ state
        zr = _sigmoid(x[:, : 2 * hidden] + s[:, : 2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        n = np.tanh(x[:, 2 * hidden :] + r * s[:, 2 * hidden :])
        if steps is not None:
            steps.append((h, z, r, n, s[:, 2 * hidden :]))
        h = n + z * (h - n)
        out[t] = h
    return out


def _run_back(grad: np.ndarray, state: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the state weights."""
    hidden = state.shape[0]
    gates, by_state = np.empty((*grad.shape[:2], 3 * hidden), np.float32), np.zeros_like(state)
    after = np.zeros_like(grad[0])
    for t in range(len(grad) - 1, -1, -1):
        h, z, r, n, s = steps[t]
        d = grad[t] + after
        dn = d * (1 - z) * (1 - n * n)
        gates[t] = np.concatenate([d * (h - n) * z * (1 - z), dn * s * r * (1 - r), dn], axis=1)
        through = gates[t].copy()
        through[:, 2 * hidden :] *= r
        by_state += h.T @ through
        after = d * z + through @ state.T
    return gates, by_state


def project(inputs: np.ndarray, weights: Weights) -> np.ndarray:
    """Input projections of both directions side by side; a word's need computing only once."""
    return np.concatenate([inputs @ weights[f"{w}_in"] + weights[f"{w}_bias"] for w in ("ahead", "back")], axis=-1)


def logits(projected: np.ndarray, present: np.ndarray, weights: Weights, trace: dict | None = None) -> np.ndarray:
    """The logit of each window, from projections (time, batch, 6 x hidden) and a mask (time, batch)."""
    half = projected.shape[2] // 2
    ahead_steps, back_steps = ([], []) if trace is not None else (None, None)
    ahead = _run(projected[:, :, :half], weights["ahead_state"], ahead_steps)
    back = _run(projected[::-1, :, half:], weights["back_state"], back_steps)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    focus = np.where(present, states @ weights["pool"], -1e9)
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if trace is not None:
        trace.update(states=states, share=share, pooled=pooled, ahead=ahead_steps, back=back_steps)
    return pooled @ weights["out"] + weights["bias"][0]


def gradients(inputs: np.ndarray, present: np.ndarray, target: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean log loss of a batch (time, batch, inputs) and its gradients."""
    trace: dict = {}
    p = _sigmoid(logits(project(inputs, weights), present, weights, trace))
    loss = -np.mean(np.log(np.where(target > 0.5, p, 1 - p) + 1e-7))
    d = ((p - target) / len(target)).astype(np.float32)
    states, share, pooled = trace["states"], trace["share"], trace["pooled"]
    grads = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
    by_pooled = d[:, None] * weights["out"]
    by_focus = share * (np.einsum("tbh,bh->tb", states, by_pooled) - (pooled * by_pooled).sum(axis=1))
    grads["pool"] = np.einsum("tb,tbh->h", by_focus, states)
    by_states = share[:, :, None] * by_pooled + by_focus[:, :, None] * weights["pool"]
    half = states.shape[2] // 2
    for way, part, order in (("ahead", by_states[:, :, :half], 1), ("back", by_states[:, :, half:], -1)):
        gates, grads[f"{way}_state"] = _run_back(part[::order], weights[f"{way}_state"], trace[way])
        grads[f"{way}_in"] = np.einsum("tbi,tbg->ig", inputs[::order], gates)
        grads[f"{way}_bias"] = gates.sum(axis=(0, 1))
    return float(loss), grads


def train(inputs: np.ndarray, present: np.ndarray, target: np.ndarray, weights: Weights, epochs: int, seed: int = 0) -> Weights:
    """Adam over shuffled batches of windows (time, windows, inputs)."""
    rng = np.random.default_rng(seed)
    mean, square, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    weights = dict(weights)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(target)), -(-len(target) // 128)):
            step += 1
            _, grads = gradients(inputs[:, batch], present[:, batch], target[batch], weights)
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                weights[k] = (weights[k] - 0.01 * move).astype(np.float32)
    return weights
