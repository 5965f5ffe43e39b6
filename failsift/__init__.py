"""failsift: scalable root cause analysis of test suite failures on Spark."""

from failsift.functions.signatures import Mask, signature
from failsift.jobs.reports import ReportRun, read_csv_executions, run_report
from failsift.operators.counts import signature_counts, top_errors
from failsift.operators.events import error_events, failure_messages, with_signatures
from failsift.operators.layout import InputError, Layout, bind_layout
from failsift.operators.report import display_headers, failure_report, sort_report
from failsift.session import get_session

__all__ = [
    "InputError",
    "Layout",
    "Mask",
    "ReportRun",
    "bind_layout",
    "display_headers",
    "error_events",
    "failure_messages",
    "failure_report",
    "get_session",
    "read_csv_executions",
    "run_report",
    "signature",
    "signature_counts",
    "sort_report",
    "top_errors",
    "with_signatures",
]
