"""Models fitted for many series at once: additive trend/seasonality and next-bar regressions."""
