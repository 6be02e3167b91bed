"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from .plans import leads, ledger, models, offers, outreach, streams

JOBS = {
    name[:-len("_job")]: fn
    for module in (leads, ledger, models, offers, outreach, streams)
    for name, fn in vars(module).items()
    if name.endswith("_job") and callable(fn)
}
