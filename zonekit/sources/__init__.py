"""Sources and sinks: capture files, the capture store listing, CSV reports."""
