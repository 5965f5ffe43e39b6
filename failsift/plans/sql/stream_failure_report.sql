${failure_report}
