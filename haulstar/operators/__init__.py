"""DataFrame-to-DataFrame operators: conform, refine, quality, star, marts, measures, time
calculations, access filters, reports, the lane network and telemetry."""
