"""End-to-end jobs: load filings, build reports, load prices."""
