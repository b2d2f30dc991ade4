"""A direct, single-machine LOWESS written from Cleveland (1979), used only to check the Spark plan.

Local linear fits over the k = floor(frac*n) nearest points (the window
is the contiguous run of sorted points centred on x0 as far as possible),
tricube weights scaled by the window's farthest point, then robustness
rounds with bisquare weights of residuals over six median absolute
residuals.  Tied x values share the fit of their first occurrence.
"""

import numpy as np


def lowess(x, y, frac=0.3, iterations=3):
    order = np.lexsort((y, x))
    x = np.asarray(x, float)[order]
    y = np.asarray(y, float)[order]
    n = len(x)
    k = int(np.floor(frac * n + 1e-10))
    robust = np.ones(n)
    fit = np.zeros(n)
    for rnd in range(iterations + 1):
        left = 0
        for i in range(n):
            if i > 0 and x[i] == x[i - 1]:
                fit[i] = fit[i - 1]
                continue
            while left + k < n and x[i] > (x[left] + x[left + k]) / 2.0:
                left += 1
            xs = x[left:left + k]
            ys = y[left:left + k]
            h = max(x[i] - xs[0], xs[-1] - x[i])
            d = np.abs(xs - x[i]) / h if h > 0 else np.zeros(k)
            w = (1 - np.minimum(d, 1.0) ** 3) ** 3 * robust[left:left + k]
            s0 = w.sum()
            if s0 <= 0 or np.count_nonzero(w) <= 1:
                fit[i] = y[i]
                continue
            u = xs - x[i]
            ubar = (w * u).sum() / s0
            ybar = (w * ys).sum() / s0
            var = (w * u * u).sum() / s0 - ubar * ubar
            cov = (w * u * ys).sum() / s0 - ubar * ybar
            fit[i] = ybar + (cov / var) * (0 - ubar) if var > 1e-12 else ybar
        if rnd == iterations:
            break
        r = np.abs(y - fit)
        m = np.median(r)
        if m > 0:
            s = r / (6 * m)
            robust = np.where(s < 1, (1 - s * s) ** 2, 0.0)
        else:
            robust = (r == 0).astype(float)
    return x, fit


def interpolate(xs, ys, q):
    out = np.interp(q, xs, ys)
    out = np.where((q < xs[0]) | (q > xs[-1]) | np.isnan(q), np.nan, out)
    return out
