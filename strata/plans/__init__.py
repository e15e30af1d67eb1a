"""The retail jobs: table specs, marts, history reports, reports, checks, ingest and refresh."""
