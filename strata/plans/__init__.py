"""Jobs and reports over the layers of the travel-booking source model."""
