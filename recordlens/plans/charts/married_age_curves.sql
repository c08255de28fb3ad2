-- The densities of both ages among the married.
SELECT curve AS measure, i, x, bandwidth, density FROM exact_curves WHERE chart = 'married'
