"""The linear delay model in plain pandas and numpy, to compare the Spark jobs with."""

import numpy as np
import pandas as pd

TEXTS = ["FlightNum", "TailNum", "UniqueCarrier", "Origin", "Dest"]
NUMBERS = ["Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"]


class PlainModel:
    """Fitted on ``rows`` with ``label``; category indexes and selection may come from other rows."""

    def __init__(self, rows, prepared=None, more=(), threshold=0.2, penalty=0.8, unseen_last=False):
        self.unseen_last = unseen_last  # unknown text values get the index after the last
        prepared = rows if prepared is None else prepared
        self.texts = [c for c in TEXTS if prepared[c].dtype.kind not in "if"]
        numbers = [*NUMBERS, *[c for c in TEXTS if c not in self.texts], *more]
        self.index = {}
        for c in self.texts:
            counts = prepared[c].value_counts()
            self.index[c] = {v: i for i, (_, v) in enumerate(sorted((-n, v) for v, n in counts.items()))}
        x, y = self.numbers(prepared, numbers + self.texts), prepared.label.to_numpy(float)
        r = {c: abs(np.corrcoef(x[c], y)[0, 1]) if x[c].nunique() > 1 and len(set(y)) > 1 else 1.0 for c in x}
        self.kept = [c for c in reversed(numbers + self.texts) if r[c] >= threshold]
        x, y = self.numbers(rows, self.kept), rows.label.to_numpy(float)
        self.mean, self.spread = x.mean(), x.std(ddof=0).replace(0.0, 1.0)
        a = ((x - self.mean) / self.spread).to_numpy(float)
        ridge = penalty / (y.std() or 1.0) * np.eye(len(self.kept))
        self.weights = np.linalg.solve(a.T @ a / len(y) + ridge, a.T @ (y - y.mean()) / len(y))
        self.intercept = y.mean()

    def numbers(self, rows, columns):
        x = pd.DataFrame({c: rows[c].map(self.index[c]) if c in self.index else rows[c].astype(float) for c in columns}, index=rows.index)
        return x.fillna({c: len(self.index[c]) for c in columns if c in self.index}) if self.unseen_last else x

    def predict(self, rows):
        """NaN where a kept feature is missing or unknown."""
        x = (self.numbers(rows, self.kept) - self.mean) / self.spread
        return x.to_numpy(float) @ self.weights + self.intercept
